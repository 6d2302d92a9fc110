"""Find shingles shared across text classes: the map and reduce sides of the shuffle by shingle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import flatten_lists, list_array
from shelfcast.llm.words import mix64

SHINGLE_PARTITION_SCHEMA = "part bigint, shingles array<bigint>, labels array<bigint>"


def partition_shingles(
    pools: Iterable[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each pool's distinct `shingles`. `whole` marks pools covering an entire class.

    Two complete classes in a shingle's default partition are enough to mark it as shared. Two or
    more additional ones mark each other as shared in any partition, so they are salted to keep a
    common passage from causing data skew.
    """
    for batch in filter(len, pools):
        shingles, counts = flatten_lists(batch["shingles"])
        pool_labels = np.asarray(batch["label"])
        labels, is_complete = pool_labels.repeat(counts), np.asarray(
            batch["whole"]
        ).repeat(counts)
        order = np.lexsort((~is_complete, shingles))
        shingles, labels = shingles[order], labels[order]
        is_extra = np.zeros(len(order), bool)
        is_extra[2:] = is_complete[order[2:]] & (shingles[2:] == shingles[:-2])
        is_salted = is_extra & (np.roll(is_extra, 1) | np.roll(is_extra, -1))
        salt = int(mix64(pool_labels[:1].view(np.uint64).copy())[0]) % parts
        partition_ids = (shingles % parts + is_salted * salt) % parts
        order = partition_ids.argsort(kind="stable")
        unique_partition_ids, sizes = np.unique(partition_ids, return_counts=True)
        list_columns = [
            list_array(values[order], sizes) for values in (shingles, labels)
        ]
        yield pa.record_batch(
            [unique_partition_ids, *list_columns], ["part", "shingles", "labels"]
        )


def count_shared_shingles(part: pa.Table) -> pa.Table:
    """Return the count `n` of distinct shingles each `label` shares with others in a partition."""
    shingles, labels = (flatten_lists(part[name])[0] for name in ("shingles", "labels"))
    order = np.lexsort((labels, shingles))
    shingles, labels = shingles[order], labels[order]
    is_new = np.append(
        True, (shingles[1:] != shingles[:-1]) | (labels[1:] != labels[:-1])
    )
    shingles = shingles[is_new]
    labels = labels[is_new]
    equals_next = shingles[1:] == shingles[:-1]
    is_shared = np.append(False, equals_next) | np.append(equals_next, False)
    return pa.table(
        list(np.unique(labels[is_shared], return_counts=True)), ["label", "n"]
    )

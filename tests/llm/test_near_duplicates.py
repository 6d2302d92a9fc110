import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import cluster
from shelfcast.llm import alignment, near_duplicates
from shelfcast.llm.alignment import banded_distance, within_edit_distance
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from shelfcast.llm.order_minhash import OrderMinHash
from tests.llm.texts import (
    LONG_TEXT,
    collect_by_doc_id,
    apply_random_edits,
    make_df,
    make_docs_df,
    words,
)
from tests.support import get_operator_row_counts, count_shuffled_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=25).map(np.array)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(previous[j] + (a != b), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_classes(texts):
    shingles = [list(zip(*(text[offset:] for offset in range(5)))) for text in texts]
    classes = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        low, high = sorted((classes[i], classes[j]))
        if low != high and 2 * len({*a} & {*b}) > len(a):
            if 5 * edit_distance(a, b) <= max(len(a), len(b)):
                classes = [low if label == high else label for label in classes]
    return dict(enumerate(classes))


def test_banded_distance_matches_full_dp_table(monkeypatch):
    monkeypatch.setattr(alignment, "COLUMNS_PER_STRIPE", 3)
    monkeypatch.setattr(alignment, "NARROW_BAND", 1)

    @settings(deadline=None, max_examples=400)
    @given(SEQUENCES, SEQUENCES)
    def assert_matches_reference(first, second):
        distance = int(edit_distance(first, second))
        assert (
            banded_distance(first, second, 0)
            >= banded_distance(first, second, 25)
            == distance
        )
        assert within_edit_distance(first, second, distance)
        assert not within_edit_distance(first, second, distance - 1)

    assert_matches_reference()


def test_order_minhash_is_sensitive_to_order_and_repetition():
    parts = [" ".join(words(60, seed)) for seed in range(8)]
    texts = [parts, [*parts, "end"], parts[::-1], parts * 4]
    buckets = (
        OrderMinHash(sketches=200)
        .sketch(pa.array(map(" ".join, texts)))
        .field("buckets")
    )
    original, *variants = np.array(buckets.to_pylist())
    near_duplicate_sim, reordered_sim, repeated_sim = (
        (original == variant).mean() for variant in variants
    )
    assert near_duplicate_sim > 0.95 and reordered_sim < 0.1 and repeated_sim < 0.1


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    labels = dict(
        connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    )
    assert labels == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_classes_match_brute_force_when_candidate_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 150)
    monkeypatch.setattr(cluster, "ROWS_PER_SALT", 10)
    original = words(100, "original")
    passage = words(60, "shared")
    texts = [apply_random_edits(original, 1 + seed % 7, seed) for seed in range(60)]
    texts += [
        apply_random_edits(text, 1, seed) for seed, text in enumerate(texts[:40], 100)
    ]
    texts += [words(25, seed) + passage for seed in range(200, 240)]
    texts += [texts[-1]] * 20 + [apply_random_edits(texts[-2], 1, 0)]
    random.Random(0).shuffle(texts)
    classes_df = near_duplicate_classes(make_docs_df(spark, map(" ".join, texts)))
    assert collect_by_doc_id(classes_df, "class_id") == brute_force_classes(texts)


def test_shared_shingle_counts_are_exact_without_explode(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    rng = random.Random(0)
    rows = []
    shingles_by_label = {}
    for node in range(400):
        label = node % 2 if node < 300 else node
        passage = range(50 * min(label, 2), 50 * min(label, 2) + 80)
        rows.append((node, label, [*passage, *rng.sample(range(-900, 0), 4)]))
        shingles_by_label.setdefault(label, set()).update(rows[-1][2])
    label_counts = Counter(
        s for shingles in shingles_by_label.values() for s in shingles
    )
    shingles_df = make_df(
        spark, rows, "node bigint, label bigint, shingles array<bigint>"
    )
    counts_df = near_duplicates._count_shared_shingles_by_label(shingles_df)
    expected = {
        label: sum(label_counts[s] > 1 for s in shingles)
        for label, shingles in shingles_by_label.items()
    }
    assert dict(counts_df.collect()) == expected
    assert not get_operator_row_counts(counts_df, "Generate") and count_shuffled_rows(
        counts_df
    ) < 5 * len(rows)


def test_handles_edge_case_rows(spark, odd_docs):
    extra_rows = [
        (9, "ONE!"),
        (10, " ".join(apply_random_edits(LONG_TEXT.split(), 300, 0))),
        (11, "?"),
        (None, "one"),
    ]
    docs_df = odd_docs.unionByName(make_df(spark, extra_rows), allowMissingColumns=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        3,
        4,
        5,
        6,
        8,
        11,
    ]
    assert near_duplicate_classes(docs_df.limit(0)).collect() == []

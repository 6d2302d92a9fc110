"""Per-day sums of packed rows. Spark has no built-in aggregate for element-wise array sums."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfcast.functions.arrays import split_batches, find_day_indices


def sum_consecutive_rows(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    measures: Sequence[str],
    axis: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows with equal `keys` into one packed row, treating null values as 0.

    Only the last partial sum carries over between chunks, so memory does not grow with group size.
    """
    carry = []
    for chunk in split_batches(batches):
        sums = _sum_runs([*carry, chunk], keys, measures, axis)
        carry = [sums.slice(len(sums) - 1)]
        if len(sums) > 1:
            yield sums.slice(0, len(sums) - 1)
    yield from carry


def _sum_runs(
    parts: Sequence[pa.RecordBatch],
    keys: Sequence[str],
    measures: Sequence[str],
    axis: np.ndarray,
) -> pa.RecordBatch:
    def flatten(name: str) -> np.ndarray:
        return np.concatenate(
            [part[name].flatten().fill_null(0).to_numpy() for part in parts]
        )

    key_cols = {key: pa.concat_arrays([part[key] for part in parts]) for key in keys}
    codes = [
        col.dictionary_encode("encode").indices.to_numpy() for col in key_cols.values()
    ]
    is_run_start = np.diff(codes, prepend=-1).any(axis=0)
    bounds = np.arange(is_run_start.sum() + 1) * len(axis)
    lengths = np.concatenate([part["d"].value_lengths().fill_null(0) for part in parts])
    indices = bounds[is_run_start.cumsum() - 1].repeat(lengths) + find_day_indices(
        axis, flatten("d")
    )
    is_present = np.zeros(bounds[-1], bool)
    is_present[indices] = True
    present_idx = np.flatnonzero(is_present)

    sums = {"d": np.tile(axis, len(bounds) - 1)}
    for name in measures:
        values = flatten(name)
        sums[name] = np.zeros(
            bounds[-1], np.int64 if values.dtype.kind == "i" else np.float64
        )
        np.add.at(sums[name], indices, values.astype(sums[name].dtype, copy=False))
    offsets = pa.array(present_idx.searchsorted(bounds), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, sums[name].take(present_idx))
        for name in sums
    }
    return pa.record_batch(
        {key: col.filter(is_run_start) for key, col in key_cols.items()} | lists
    )

"""Vectorized operations on array columns that have no Spark built-in equivalent.

These helpers run on Arrow batches inside tasks. They convert nulls to NaN and back.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

STATISTICS = (
    "count",
    "sum",
    "mean",
    "min",
    "max",
    "median",
    "var",
    "std",
    "skew",
    "kurt",
)
# Dispersion and shape statistics below this magnitude are treated as rounding error and set to 0.
ZERO_TOLERANCE = 1e-6
# Each row holds thousands of values, so chunks are kept small enough to fit in the CPU cache.
CHUNK_ROWS = 32
# Sized so that the window accumulators stay in the CPU cache during summation.
WINDOWS_PER_CHUNK = 8192


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `CHUNK_ROWS` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, CHUNK_ROWS) for start in range(0, len(batch), CHUNK_ROWS)
        )


def to_nullable_array(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, replacing NaN with null."""
    array = pa.array(values)
    if values.dtype.kind != "f" or not (is_nan := np.isnan(values)).any():
        return array
    validity_bitmap = pa.py_buffer(np.packbits(~is_nan, bitorder="little"))
    return pa.Array.from_buffers(
        array.type, len(array), [validity_bitmap, array.buffers()[1]]
    )


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Convert values to an Arrow list array with the given list lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_nullable_array(values.ravel()))


def dilate_mask(mask: np.ndarray, before: int, after: int) -> np.ndarray:
    """Extend each true element of `mask` to `before` preceding and `after` following positions."""
    counts = np.pad(mask, (after + 1, before)).cumsum()
    width = before + after + 1
    return counts[width:] > counts[:-width]


def find_day_indices(axis: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Return the index of each day in `axis`, which must be sorted and contain all of `days`."""
    if len(axis) and axis[-1] - axis[0] == len(axis) - 1:
        return days - axis[0]
    return axis.searchsorted(days)


class SeriesBatch:
    """Multiple time series concatenated into flat arrays for vectorized processing.

    `owner` holds the series index of each element.
    """

    def __init__(
        self, lengths: np.ndarray, columns: Mapping[str, np.ndarray] | pa.RecordBatch
    ):
        self.lengths = lengths
        self.columns = columns
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self._before = (
            np.arange(len(self.owner)) - (np.cumsum(lengths) - lengths)[self.owner]
        )
        self._results = {}

    @classmethod
    def of(cls, packed: pa.RecordBatch) -> "SeriesBatch":
        """Create a batch from packed series whose days are in the list column `d`."""
        return cls(packed["d"].value_lengths().to_numpy(), packed)

    def once(self, key: Hashable, compute: Callable[[], np.ndarray]) -> np.ndarray:
        """Memoize the result of `compute` under `key` for reuse across features."""
        if key not in self._results:
            self._results[key] = compute()
        return self._results[key]

    def values(self, column: str) -> np.ndarray:
        """Return a column as a flat array of doubles."""
        data = self.columns[column]
        if isinstance(data, np.ndarray):
            return data
        return self.once(column, lambda: np.asarray(data.flatten(), np.float64))

    def shifted(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Shift values by `lag` rows within each series. A negative lag acts as a lead."""
        result = np.roll(values, lag)
        rows_after = self.once(
            "entries after", lambda: self.lengths[self.owner] - self._before - 1
        )
        result[self._before < lag if lag > 0 else rows_after < -lag] = np.nan
        return result

    def days_ago(self, values: np.ndarray, days: int) -> np.ndarray:
        """Lag values by exactly `days` calendar days within each series."""
        sort_keys = (self.owner << 32) + self.values("d").astype(np.int64)
        indices = sort_keys.searchsorted(sort_keys - days)
        return np.where(sort_keys[indices] == sort_keys - days, values[indices], np.nan)

    def trailing(self, column: str, window: int, statistic: str) -> np.ndarray:
        """Compute a rolling statistic over the `window` rows ending at each row.

        Incomplete windows yield NaN.
        """

        def compute() -> np.ndarray:
            result = np.full(len(self.owner), np.nan)
            if len(result) >= window:
                with np.errstate(divide="ignore", invalid="ignore"):
                    result[window - 1 :] = _rolling_statistic(
                        self.values(column), window, statistic
                    )
            result[self._before < window - 1] = np.nan
            return result

        return self.once((column, window, statistic), compute)

    def slots(self, axis: np.ndarray) -> np.ndarray:
        """Return each element's flat index in a (series, day) matrix over the days in `axis`."""
        return self.owner * len(axis) + find_day_indices(
            axis, np.asarray(self.columns["d"].flatten())
        )

    def on_axis(self, axis: np.ndarray, *measures) -> np.ndarray:
        """Build a dense (series, measure, day) array on `axis`. Nulls and missing days become 0."""
        dense = np.zeros((len(measures), len(self.lengths) * len(axis)))
        indices = self.slots(axis)
        for target, values in zip(dense, measures, strict=True):
            target[indices] = np.where(np.isnan(values), 0, values)
        return dense.reshape(len(measures), len(self.lengths), len(axis)).swapaxes(0, 1)


def _rolling_statistic(values: np.ndarray, n: int, statistic: str) -> np.ndarray:
    if statistic in ("min", "max"):
        return _rolling_reduce(
            np.minimum if statistic == "min" else np.maximum, values, n
        )
    total = _rolling_reduce(np.add, values, n)
    match statistic:
        case "sum":
            return total
        case "mean":
            return total / n
        case "count":
            return np.where(np.isnan(total), np.nan, n)
        case "median":
            middle = np.sort(sliding_window_view(values, n))[:, [(n - 1) // 2, n // 2]]
            return np.where(np.isnan(total), np.nan, middle.mean(axis=1))
    moment = _sample_moment(sliding_window_view(values, n), total / n, statistic)
    return np.where(
        np.abs(moment) < ZERO_TOLERANCE, 0, np.where(np.isinf(moment), np.nan, moment)
    )


def _rolling_reduce(ufunc: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """Reduce each sliding window of size `n` in O(log n) passes by recursive halving.

    Unlike with prefix-sum differences, each result depends only on the values in its window.
    """
    if n == 1:
        return values
    halves = _rolling_reduce(ufunc, values, n // 2)
    combined = ufunc(halves[: -(n // 2)], halves[n // 2 :])
    return ufunc(combined[:-1], values[n - 1 :]) if n % 2 else combined


def _sample_moment(windows: np.ndarray, mean: np.ndarray, statistic: str) -> np.ndarray:
    """Compute each window's bias-corrected variance, std, skewness or excess kurtosis."""
    n = np.float64(windows.shape[1])
    sum_sq = np.zeros(len(windows))
    sum_pow = np.zeros(len(windows))
    for start in range(0, len(windows), WINDOWS_PER_CHUNK):
        chunk = slice(start, start + WINDOWS_PER_CHUNK)
        chunk_mean = mean[chunk]
        chunk_sum_sq = sum_sq[chunk]
        chunk_sum_pow = sum_pow[chunk]
        for column in windows[chunk].T:
            deviation = column - chunk_mean
            square = np.square(deviation)
            chunk_sum_sq += square
            if statistic in ("skew", "kurt"):
                chunk_sum_pow += square * (deviation if statistic == "skew" else square)
    variance = sum_sq / (n - 1)
    if statistic in ("var", "std"):
        return variance if statistic == "var" else np.sqrt(variance)
    variance[variance < ZERO_TOLERANCE**2] = np.nan
    if statistic == "skew":
        return n * sum_pow / ((n - 1) * (n - 2) * variance * np.sqrt(variance))
    return (n * (n + 1) * sum_pow / ((n - 1) * variance**2) - 3 * (n - 1) ** 2) / (
        (n - 2) * (n - 3)
    )

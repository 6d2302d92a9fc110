"""Bit-parallel sequence alignment, with dynamic programming columns stored as bit vectors."""

from collections.abc import Iterable, Sequence

import numpy as np

COLUMNS_PER_STRIPE = 128
NARROW_BAND = 16


def within_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `limit`.

    A narrow band is tried first because near duplicates usually align close to the diagonal.
    """
    length_diff = abs(len(first) - len(second))
    if length_diff > limit:
        return False
    if length_diff == 0 and np.count_nonzero(first != second) <= limit:
        return True
    max_band = (limit - length_diff) // 2
    bands = sorted({min(NARROW_BAND, max_band), max_band})
    return any(banded_distance(first, second, band) <= limit for band in bands)


def banded_distance(first: np.ndarray, second: np.ndarray, band: int) -> int:
    """Return the edit distance, or an upper bound if no optimal alignment fits in `band` diagonals.

    Runs Myers' algorithm on a window of rows that slides down with each stripe of columns. The bit
    vectors `vp` and `vn` mark the positive and negative vertical deltas in the current column;
    `hp` and `hn` mark the horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    rows, columns = sorted((first, second), key=len, reverse=True)
    low = high = base_score = vp = vn = 0
    for start in range(0, len(columns), COLUMNS_PER_STRIPE):
        stripe = columns[start : start + COLUMNS_PER_STRIPE]
        n_dropped = max(start - band, 0) - low
        n_added = (
            min(start + len(stripe) + len(rows) - len(columns) + band, len(rows)) - high
        )
        vp |= ((1 << n_added) - 1) << (high - low)
        drop_mask = (1 << n_dropped) - 1
        base_score += (
            (vp & drop_mask).bit_count() - (vn & drop_mask).bit_count() + len(stripe)
        )
        vp = vp >> n_dropped
        vn = vn >> n_dropped
        low = low + n_dropped
        high = high + n_added
        window_mask = (1 << (high - low)) - 1
        for packed in np.packbits(
            stripe[:, None] == rows[low:high], axis=1, bitorder="little"
        ):
            match_or_vn = int.from_bytes(packed.tobytes(), "little") | vn
            d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ~(d0 | hp)) & window_mask
            vn = hp & d0 & window_mask
    return base_score + vp.bit_count() - vn.bit_count() + len(rows) - high


def common_subsequence_length(first: Sequence[int], second: Iterable[int]) -> int:
    """Return the length of the longest common subsequence."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(first):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(symbol_masks.get, second)):
        matched = unmatched & match_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()

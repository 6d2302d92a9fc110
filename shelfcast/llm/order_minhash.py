"""Order MinHash sketches and alignment-based comparison of a bounded set of texts."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.alignment import within_edit_distance
from shelfcast.llm.batches import list_array, struct_array
from shelfcast.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    positions_within_groups,
    mix64,
    counts_to_offsets,
)

SKETCH_TYPE = "struct<fingerprint: binary, n_shingles: bigint, buckets: array<bigint>>"
POSITION_MASK = np.uint64(0xFFFFFFFF)
OVERLAP_COLUMNS = 1 << 15


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts whose word shingle sequences have an edit similarity of at least `similarity`.

    Edit similarity is 1 - edits / length of the longer sequence. Each of the `sketches` takes the
    `minima` smallest occurrence-labelled shingles under its own hash, in text order. Two texts at
    exactly 0.8 collide in a sketch with probability 0.3, so 24 sketches miss one such pair in 4,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 3
    sketches: int = 24

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word fingerprint, shingle count, and one bucket per sketch."""
        words = Words.of(texts)
        shingles, counts = words.shingles(self.shingle_words)
        hashes = _hash_with_occurrence(shingles, counts)
        starts = counts_to_offsets(counts[counts > 0])[:-1]
        positions = np.arange(len(shingles), dtype=np.uint64)
        buckets = np.empty((len(starts), self.sketches), np.uint64)
        for sketch, seed in enumerate(
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        ):
            # Pack the position into the low bits so the minimum also gives the argmin.
            keys = hashes * seed
            keys &= ~POSITION_MASK
            keys |= positions
            min_positions = np.empty((self.minima, len(starts)), np.intp)
            for argmins in min_positions:
                argmins[:] = np.minimum.reduceat(keys, starts) & POSITION_MASK
                keys[argmins] |= ~POSITION_MASK
            buckets[:, sketch] = seed
            for indices in np.sort(min_positions, axis=0):
                buckets[:, sketch] = mix64(buckets[:, sketch] + shingles[indices])
        contents = (
            words[i].tobytes() or (texts[i].as_py() or "").encode()
            for i in range(len(texts))
        )
        digests = [hashlib.sha256(content).digest()[:16] for content in contents]
        return struct_array(
            fingerprint=pa.array(digests, pa.binary()),
            n_shingles=counts,
            buckets=list_array(
                buckets.ravel().view(np.int64), (counts > 0) * self.sketches
            ),
        )

    def labelled_shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingles, hashed with their occurrence index."""
        shingles, counts = Words.of(texts).shingles(self.shingle_words)
        return list_array(
            _hash_with_occurrence(shingles, counts).view(np.int64), counts
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges `a`, `b` connecting the `label`s of a tile's similar `text`s.

        Two texts are aligned only if they are not yet connected and share enough shingles.
        """
        shingles, counts = Words.of(tile["text"].combine_chunks()).shingles(
            self.shingle_words
        )
        sequences = np.split(shingles, counts_to_offsets(counts)[1:-1])
        max_lengths = np.maximum.outer(counts, counts)
        max_edits = np.floor((1 - self.similarity) * max_lengths + 1e-6).astype(int)
        slack = _count_pairwise_overlaps(
            _hash_with_occurrence(shingles, counts), counts
        ) - (max_lengths - max_edits)
        input_labels = tile["label"].to_numpy()
        labels = input_labels.copy()
        pairs = np.argwhere(np.triu((slack >= 0) & (labels[:, None] != labels)))
        for i, j in pairs[np.argsort(-slack[tuple(pairs.T)], kind="stable")].tolist():
            low, high = sorted((labels[i], labels[j]))
            if low != high and within_edit_distance(
                sequences[i], sequences[j], int(max_edits[i, j])
            ):
                labels[labels == high] = low
        return pa.table(
            {
                "a": input_labels[input_labels != labels],
                "b": labels[input_labels != labels],
            }
        )


def _hash_with_occurrence(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Make a text's shingles distinct by hashing each with its occurrence index."""
    keys = shingles + np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(keys[order][1:] != keys[order][:-1]) + 1
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[order] = positions_within_groups(
        np.diff(run_starts, prepend=0, append=len(keys))
    )
    return mix64(shingles + occurrences * GOLDEN_RATIO_64)


def _count_pairwise_overlaps(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count shared labelled shingles per pair of distinct texts, an upper bound on alignment matches."""
    _, shingle_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(counts)), counts)[is_shared]
    chunks, columns = np.divmod(
        (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]], OVERLAP_COLUMNS
    )
    overlaps = np.zeros((len(counts), len(counts)))
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(counts), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlaps += incidence @ incidence.T
    return overlaps

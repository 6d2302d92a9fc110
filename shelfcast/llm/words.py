"""Tokenization of text batches into flat arrays of word hashes, plus shared array utilities."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table of word bytes: ASCII letters, digits and every byte of a non-ASCII character.
WORD_BYTES = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ascii_rules: bool = False) -> "Words":
        """Case-fold the texts and split on whitespace and punctuation. A null text has no words.

        With `ascii_rules`, only A-Z is lowercased and every non-ASCII character is part of a word.
        """
        texts = texts.cast(pa.string()).fill_null("")
        lowercased = pc.ascii_lower(texts) if ascii_rules else pc.utf8_lower(texts)
        content, text_offsets = utf8_content(
            pc.binary_join_element_wise("", lowercased, " ")
        )
        content = (
            content if ascii_rules else content.replace("ß".encode(), b"ss")
        ) + bytes(8)
        is_word_byte = np.frombuffer(bytearray(content).translate(WORD_BYTES), bool)
        if not ascii_rules:
            is_word_byte[_punctuation_bytes(np.frombuffer(content, np.uint8))] = False
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        hashes, first_bytes = _hash_spans(content, starts, lengths)
        return cls(hashes, first_bytes, lengths, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return positions_within_groups(self.counts)

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams in text order, and the n-gram count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return (
            mix64(
                ngram_hashes(self.hashes, ngram_size)[
                    concat_ranges(self.offsets[:-1], counts)
                ]
            ),
            counts,
        )


class Vocabulary:
    """Maps a fixed set of hashes to ids in ascending order. A bitmap filters out most unknown hashes."""

    TABLE_SIZE = 1 << 18

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._maybe = np.zeros(self.TABLE_SIZE, bool)
        self._maybe[self._slots(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of in-vocabulary values in `hashes`, and their vocabulary ids."""
        positions = np.flatnonzero(self._maybe[self._slots(hashes)])
        vocab_ids = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self) - 1
        )
        in_vocab = self.hashes[vocab_ids] == hashes[positions]
        return positions[in_vocab], vocab_ids[in_vocab]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (self.TABLE_SIZE - 1)


def utf8_content(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of `texts`, which must have no nulls."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[texts.offset]
    return data_buffer.slice(start, offsets[-1]).to_pybytes(), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` consecutive words."""
    window_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return window_hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, starting at 0 and ending at the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group, given the group sizes."""
    return concat_ranges(0, counts)


def count_distinct_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group id, 32-bit value) pairs and their counts."""
    pairs, counts = np.unique(
        group_ids << 32 | values.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _punctuation_bytes(content: np.ndarray) -> np.ndarray:
    """Return the byte indices of Latin-1 symbols and general and CJK punctuation in UTF-8 content."""
    two_byte_starts = np.flatnonzero(content == 0xC2)
    three_byte_starts = np.flatnonzero((content | 1) == 0xE3)
    three_byte_starts = three_byte_starts[content[three_byte_starts + 1] == 0x80]
    return np.concatenate(
        [
            two_byte_starts,
            two_byte_starts + 1,
            three_byte_starts,
            three_byte_starts + 1,
            three_byte_starts + 2,
        ]
    )


def _hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple:
    """Hash spans of padded content in 8-byte chunks. Also return the first 8 bytes of each span."""
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    first_bytes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    sums = first_bytes.copy()
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        sums,
        span_indices,
        mix64(tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(sums), first_bytes

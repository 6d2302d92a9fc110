"""Batched byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent
pair is compatible, that is, encodes to that same pair. Greedy longest match proposes tokens, all
pairs are verified at once, and only words that fail fall back to iterative merging.

Token sequences are stored in one flat array, with a parallel array of each token's word index.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import list_array
from shelfcast.llm.words import GOLDEN_RATIO_64, counts_to_offsets, utf8_content

NO_MERGE_RANK = (1 << 31) - 1
# Words are processed in lockstep, one array operation per step. Longer words are merged one by one.
MAX_VECTORIZED_WORD_BYTES = 64
WORDS_PER_BATCH = 8192
# In the byte alphabet, printable bytes map to themselves and the rest map to U+0100 onward.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_ALPHABET = [
    chr(0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
]


class PairMap:
    """A hash table mapping pairs of small integers to integers, with vectorized linear probing."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        self._shift = 62 - len(entries).bit_length()
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        order = np.argsort(self._home(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys)[order] - indices) + indices
        self._keys = np.full((1 << 64 - self._shift) + len(keys), -1)
        self._values = np.full(len(self._keys), NO_MERGE_RANK, np.int32)
        self._keys[slots], self._values[slots] = (
            keys[order],
            np.array([*entries.values()])[order],
        )

    def get(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or `NO_MERGE_RANK` if the pair is missing."""
        keys = lefts.astype(np.int64) << 32 | rights
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)


class MergeTable:
    """A byte-level BPE vocabulary and its ranked merges. Word-final tokens end in `suffix`."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        self._inner = np.array([vocabulary[char] for char in BYTE_ALPHABET], np.int32)
        self._final = np.array(
            [vocabulary[char + suffix] for char in BYTE_ALPHABET], np.int32
        )
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        lefts, rights, self._made = np.array(ids, np.int32).reshape(-1, 3).T
        self._rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(ids)}
        self._ranks = PairMap(self._rank_of)
        ranks = np.arange(len(ids))
        merge_by_token = np.full((3, max(vocabulary.values()) + 1), -1, np.int32)
        merge_by_token[:, self._made] = ranks, lefts, rights
        self._born, self._left, self._right = merge_by_token
        max_child_ranks = np.maximum(self._born[lefts], self._born[rights])
        if (self._born[self._made] != ranks).any() or (max_child_ranks >= ranks).any():
            raise ValueError("each token must come from one merge of earlier tokens")

        # Only tokens that encode to themselves may be proposed.
        symbols_by_token = {
            token: (token,) for token in [*self._inner.tolist(), *self._final.tolist()]
        }
        for (a, b, token), is_compatible in zip(
            ids, self.compatible(lefts, rights, ranks)
        ):
            if is_compatible and a in symbols_by_token and b in symbols_by_token:
                symbols_by_token[token] = symbols_by_token[a] + symbols_by_token[b]
        self._trie, self._token_at = _build_trie(symbols_by_token)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        starts = range(0, max(len(words), 1), WORDS_PER_BATCH)
        return pa.concat_arrays(
            [self._encode(words.slice(i, WORDS_PER_BATCH)) for i in starts]
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        content, offsets = utf8_content(words.cast(pa.string()))
        content = np.frombuffer(content, np.uint8)
        sizes = np.diff(offsets)
        symbols = self._inner[content]
        last_positions = offsets[1:][sizes > 0] - 1
        symbols[last_positions] = self._final[content[last_positions]]

        short_word_indices = np.flatnonzero(
            (sizes > 0) & (sizes <= MAX_VECTORIZED_WORD_BYTES)
        )
        word_indices, tokens = self.propose(symbols, offsets, short_word_indices)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), NO_MERGE_RANK),
        )
        failed = np.zeros(len(words), bool)
        failed[word_indices[pair_starts[~is_compatible]]] = True

        parts = [(word_indices[~failed[word_indices]], tokens[~failed[word_indices]])]
        parts += self.merge_in_lockstep(
            symbols[np.repeat(failed, sizes)], sizes * failed
        )
        for word_idx in np.flatnonzero(sizes > MAX_VECTORIZED_WORD_BYTES):
            merged = self._merge_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            parts.append((np.full(len(merged), word_idx), np.array(merged, np.int32)))
        word_indices, tokens = _concat_in_word_order(parts)
        return list_array(tokens, np.bincount(word_indices, minlength=len(words)))

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
    ) -> tuple:
        """Tokenize all given words at once using left-to-right greedy longest match."""
        positions = offsets[word_indices]
        nodes = np.zeros(len(word_indices), np.int32)
        parts = []
        longest_matches = nodes.copy()
        match_ends = positions.copy()
        while len(word_indices):
            nodes = self._trie.get(nodes, symbols[positions])
            positions = positions + 1
            tokens = self._token_at.take(nodes, mode="clip")
            longest_matches = np.where(tokens >= 0, tokens, longest_matches)
            match_ends = np.where(tokens >= 0, positions, match_ends)
            should_emit = (nodes == NO_MERGE_RANK) | (
                positions == offsets[word_indices + 1]
            )
            parts.append((word_indices[should_emit], longest_matches[should_emit]))
            nodes[should_emit], positions[should_emit] = 0, match_ends[should_emit]
            active = np.flatnonzero(positions < offsets[word_indices + 1])
            state = (word_indices, positions, nodes, longest_matches, match_ends)
            word_indices, positions, nodes, longest_matches, match_ends = (
                values[active] for values in state
            )
        return _concat_in_word_order(parts)

    def compatible(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return whether no merge ranked below `rank_limits` crosses each token pair's boundary.

        Undoes the merges at the boundary in reverse order, checking at each step whether the two
        adjacent symbols would have merged before either was consumed by another merge.
        """
        is_compatible = np.ones(len(lefts), bool)
        pending_pairs = np.arange(len(lefts))
        while len(pending_pairs):
            crosses_boundary = self._ranks.get(lefts, rights) < rank_limits
            is_compatible[pending_pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[lefts], self._born[rights]) >= 0
            )
            pending_pairs = pending_pairs[active]
            lefts = lefts[active]
            rights = rights[active]
            left_is_later = self._born[lefts] > self._born[rights]
            # Equal-rank merges apply left to right, so a tie only invalidates the right token.
            rank_limits = np.where(
                left_is_later, self._born[lefts], self._born[rights] + 1
            )
            lefts = np.where(left_is_later, self._right[lefts], lefts)
            rights = np.where(left_is_later, rights, self._left[rights])
        return is_compatible

    def merge_in_lockstep(self, symbols: np.ndarray, sizes: np.ndarray) -> list[tuple]:
        """Run exact BPE, merging the leftmost lowest-rank pair of every word at each step."""
        word_indices = np.flatnonzero(sizes)
        sizes = sizes[sizes > 0]
        finished = []
        while len(word_indices):
            offsets = counts_to_offsets(sizes)
            ranks = self._ranks.get(symbols, np.roll(symbols, -1)).astype(np.int64)
            ranks[offsets[1:] - 1] = NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            active = best_merges >> 32 < NO_MERGE_RANK
            positions = best_merges[active] & 0xFFFFFFFF
            keep_mask = np.repeat(active, sizes)
            finished.append(
                (np.repeat(word_indices[~active], sizes[~active]), symbols[~keep_mask])
            )
            symbols[positions], keep_mask[positions + 1] = (
                self._made[ranks[positions]],
                False,
            )
            word_indices = word_indices[active]
            sizes = sizes[active] - 1
            symbols = symbols[keep_mask]
        return finished

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        symbols = [None, *word, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        ranks = map(self._rank_of.get, pairwise(symbols))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._rank_of.get((symbols[pos], symbols[right])) != rank:
                continue
            symbols[pos], symbols[right] = int(self._made[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (symbols[left], symbols[next_pos[left]])) in self._rank_of:
                    heapq.heappush(heap, (self._rank_of[pair], left))
        return [symbol for symbol in symbols if symbol is not None]


def _build_trie(
    symbols_by_token: Mapping[int, Sequence[int]],
) -> tuple[PairMap, np.ndarray]:
    """Return the (node, symbol) transitions and the token ending at each node (-1 if none)."""
    transitions, terminal_nodes = {}, []
    for symbols in symbols_by_token.values():
        node = 0
        for symbol in symbols:
            node = transitions.setdefault((node, symbol), len(transitions) + 1)
        terminal_nodes.append(node)
    tokens = np.full(len(transitions) + 2, -1, np.int32)
    tokens[terminal_nodes] = list(symbols_by_token)
    return PairMap(transitions), tokens


def _concat_in_word_order(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    word_indices, tokens = map(
        np.concatenate, zip((np.empty(0, int), np.empty(0, np.int32)), *parts)
    )
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], tokens[order]

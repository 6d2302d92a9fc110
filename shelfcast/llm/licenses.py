"""License scanning by an exact set-similarity join of text blocks with notice templates.

Tokens are word bigrams. Blocks overlap by half and are twice as long as the longest template, so
every notice is fully contained in a block. A block matches a template if it contains a given
fraction of the template's tokens. With tokens sorted by ascending corpus frequency, three filters
prune nearly all (block, template) pairs with no false negatives:

- prefix: the block contains none of the template's rarest tokens;
- length: the block contains too few tokens from the template vocabulary;
- position: too few tokens follow the first shared token, in either the block or the template.

The templates are indexed and broadcast, so only token counts are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
    when,
)

from shelfcast.llm.batches import (
    make_batch_udf,
    list_array,
    iter_slices,
    struct_array,
    with_struct_fields,
)
from shelfcast.llm.license_notices import NOTICES, Template
from shelfcast.llm.words import (
    Vocabulary,
    Words,
    positions_within_groups,
    counts_to_offsets,
    concat_ranges,
    count_distinct_pairs,
)

TOKEN_WORDS = 2
SCAN_TYPE = """struct<
    n_words: bigint,
    phrases: array<struct<label: string, word: bigint>>,
    matches: array<struct<label: string, word: bigint, containment: double, named: boolean>>
>"""


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str],
    templates: Sequence[Template] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add `n_words`, `phrases`, `matches`, `licenses` and `license_score` for the whole `text`.

    The `phrases` argument maps phrases to labels; the column lists every exact occurrence.
    `matches` lists the word offset of each block containing at least `threshold` of a template's
    tokens, and whether it contains the template's name. `licenses` holds the sorted labels of the
    phrases and named matches. The score is their highest containment, with a phrase scoring 1.

    Words are runs of digits, letters and non-ASCII characters, with A-Z case-folded. Null and empty
    texts have no words, no licenses and a score of 0. Rows are scanned independently, including
    duplicates, and an empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = Vocabulary(_tokenize([template.text for template in templates])[0])
    index = TemplateIndex(
        templates, vocabulary, token_frequencies(docs, vocabulary), threshold
    )
    scan_udf = make_batch_udf(
        docs.sparkSession, partial(_scan, index, dict(phrases)), SCAN_TYPE
    )
    named_matches = F.filter("matches", lambda match: match["named"])
    max_containment = coalesce(array_max(named_matches["containment"]), lit(0.0))
    return with_struct_fields(docs, scan_udf("text")).withColumns(
        {
            "licenses": sorted_set(
                concat(col("phrases.label"), named_matches["label"])
            ),
            "license_score": when(size("phrases") > 0, 1.0).otherwise(max_containment),
        }
    )


def sorted_set(values: Column) -> Column:
    return sort_array(array_distinct(values))


def token_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each template token across the corpus."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                counts += np.bincount(
                    vocabulary.find(_tokenize(texts)[0])[1], minlength=len(counts)
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token bigint, uses bigint"
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for token, count in partial_counts.groupBy("token").sum("uses").collect():
        frequencies[token] = count
    return frequencies


class TemplateIndex:
    """An inverted index of template prefixes, with tokens ranked by ascending frequency."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: Vocabulary,
        frequencies: np.ndarray,
        threshold: float,
    ):
        self.labels = pa.array([template.label for template in templates], pa.string())
        self._vocabulary = vocabulary
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        texts = [template.text for template in templates]
        self.stride = int(_tokenize(texts)[1].max(initial=1))
        self._holds = self._incidence(texts)
        self._names = self._incidence([template.name for template in templates])
        self._sizes = self._holds.sum(axis=1)
        if not self._sizes.all():
            raise ValueError(f"a template needs at least {TOKEN_WORDS} words")
        self._needed = np.maximum(
            np.ceil(threshold * self._sizes - 1e-9).astype(int), 1
        )
        suffix_lengths = self._sizes[:, None] - self._holds.cumsum(axis=1) + 1
        in_prefix = self._holds & (suffix_lengths >= self._needed[:, None])
        self._postings = np.nonzero(in_prefix.T)[1]
        self._posting_bounds = counts_to_offsets(in_prefix.sum(axis=0))

    def matches(self, words: Words) -> pa.ListArray:
        """Return all (block, template) pairs that meet the threshold for each text."""
        tokens, counts = words.shingles(TOKEN_WORDS)
        block_counts = np.maximum(-(-counts // self.stride) - 1, 1)
        block_offsets = counts_to_offsets(block_counts)
        blocks, ranks = self._block_tokens(tokens, counts, block_offsets)
        sizes = np.bincount(blocks, minlength=block_offsets[-1])
        blocks, templates = self._candidates(blocks, ranks, sizes)

        pair_indices = np.repeat(np.arange(len(blocks)), sizes[blocks])
        cells = (
            templates[pair_indices],
            ranks[concat_ranges(counts_to_offsets(sizes)[blocks], sizes[blocks])],
        )
        overlaps = np.bincount(pair_indices[self._holds[cells]], minlength=len(blocks))
        name_overlaps = np.bincount(
            pair_indices[self._names[cells]], minlength=len(blocks)
        )
        is_match = overlaps >= self._needed[templates]
        blocks = blocks[is_match]
        templates = templates[is_match]
        text_indices = np.searchsorted(block_offsets, blocks, "right") - 1
        match_structs = struct_array(
            label=self.labels.take(templates),
            word=(blocks - block_offsets[text_indices]) * self.stride,
            containment=overlaps[is_match] / self._sizes[templates],
            named=name_overlaps[is_match] == self._names.sum(axis=1)[templates],
        )
        return list_array(
            match_structs, np.bincount(text_indices, minlength=len(words))
        )

    def _block_tokens(
        self, tokens: np.ndarray, counts: np.ndarray, block_offsets: np.ndarray
    ):
        """Return each block's distinct template tokens, sorted by block and then rarest first."""
        positions, token_ids = self._vocabulary.find(tokens)
        token_offsets = counts_to_offsets(counts)
        text_indices = np.searchsorted(token_offsets, positions, "right") - 1
        first_blocks = block_offsets[text_indices]
        last_blocks = block_offsets[text_indices + 1] - 1
        right_blocks = (
            first_blocks + (positions - token_offsets[text_indices]) // self.stride
        )
        blocks = np.concatenate(
            [
                np.maximum(right_blocks - 1, first_blocks),
                np.minimum(right_blocks, last_blocks),
            ]
        )
        return count_distinct_pairs(blocks, np.tile(self._ranks[token_ids], 2))[:2]

    def _candidates(
        self, blocks: np.ndarray, ranks: np.ndarray, sizes: np.ndarray
    ) -> tuple:
        """Return the distinct (block, template) pairs that pass all three filters."""
        posting_counts = np.diff(self._posting_bounds)[ranks]
        templates = self._postings[
            concat_ranges(self._posting_bounds[ranks], posting_counts)
        ]
        positions, blocks = np.repeat(
            positions_within_groups(sizes), posting_counts
        ), np.repeat(blocks, posting_counts)
        length_mask = sizes[blocks] >= self._needed[templates]
        blocks, templates, positions = (
            a[length_mask] for a in (blocks, templates, positions)
        )
        position_mask = sizes[blocks] - positions >= self._needed[templates]
        return count_distinct_pairs(blocks[position_mask], templates[position_mask])[:2]

    def _incidence(self, texts: Sequence[str]) -> np.ndarray:
        tokens, counts = _tokenize(texts)
        positions, token_ids = self._vocabulary.find(tokens)
        incidence = np.zeros((len(texts), len(self._vocabulary)), bool)
        incidence[
            np.repeat(np.arange(len(texts)), counts)[positions], self._ranks[token_ids]
        ] = True
        return incidence


def _split_words(texts: pa.Array | Sequence[str]) -> Words:
    return Words.of(pa.array(texts, pa.string()), ascii_rules=True)


def _tokenize(texts: pa.Array | Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return _split_words(texts).shingles(TOKEN_WORDS)


def _scan(
    index: TemplateIndex, phrases: Mapping[str, str], texts: pa.Array
) -> pa.Array:
    words = _split_words(texts)
    phrase_positions = _find_phrase_positions(words, phrases)
    return struct_array(
        n_words=words.counts, phrases=phrase_positions, matches=index.matches(words)
    )


def _find_phrase_positions(words: Words, phrases: Mapping[str, str]) -> pa.ListArray:
    phrase_words = _split_words(list(phrases))
    matches = []
    for phrase_id in np.flatnonzero(phrase_words.counts):
        first_word, *remaining_words = phrase_words[phrase_id]
        starts = np.flatnonzero(words.hashes == first_word)
        starts = starts[
            starts + len(remaining_words) < words.offsets[words.owners[starts] + 1]
        ]
        for offset, word in enumerate(remaining_words, 1):
            starts = starts[words.hashes[starts + offset] == word]
        matches += ((start, phrase_id) for start in starts.tolist())
    starts, phrase_ids = np.array(sorted(matches), np.int64).reshape(-1, 2).T
    text_indices = words.owners[starts]
    labels = pa.array(phrases.values(), pa.string())
    phrase_positions = struct_array(
        label=labels.take(phrase_ids), word=starts - words.offsets[text_indices]
    )
    return list_array(phrase_positions, np.bincount(text_indices, minlength=len(words)))

"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into TF-IDF passages, with term weights computed over the whole
corpus. Every document passage is compared with the item passages in a latent space. One anchor
n-gram per item is also matched exactly, so every verbatim copy is retrieved. Each hit is then
verified using the longest common subsequence with the item and the presence of its answer.

The benchmark is processed in bounded-size blocks, each with its own latent space. Each corpus scan
searches as many spaces as fit within the broadcast size limit. Texts are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
)

from shelfcast.cluster import (
    broadcast_if_small,
    create_small_dataframe,
    stage,
    union_all,
)
from shelfcast.llm.alignment import common_subsequence_length
from shelfcast.llm.batches import (
    make_batch_udf,
    flatten_lists,
    list_array,
    struct_array,
)
from shelfcast.llm.corpus import text_hash, drop_rejected
from shelfcast.llm.latent import (
    HALF,
    NO_TERM,
    PASSAGE_WORDS,
    Halves,
    LatentSpace,
    TermWeights,
    passage_norms,
    sample_passages,
    terms_of,
)
from shelfcast.llm.words import Vocabulary, Words, positions_within_groups, ngram_hashes

LEAK_FIELDS = "item_id bigint, overlap double, answer_found boolean"
LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "overlap": pa.float64(), "answer_found": pa.bool_()}
)
ANCHOR_WORDS = 8


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and index size limits.

    An item is leaked if a window of twice its length contains at least the fraction `min_overlap`
    of its words in order, or `min_overlap_with_answer` plus its exact answer. In both cases, at
    least `min_words` words, or the whole item, must match. For an item without an answer, its last
    `closing_words` words are used as the answer.

    A passage is a candidate if it reaches `candidate_share` of either the cosine similarity
    expected for a verbatim copy or the unnormalised dot product of the item passage with itself.
    Each latent space is fitted on `block_passages` benchmark passages and `sample_passages` corpus
    passages. The spaces searched in one pass use at most `pass_bytes`, unless a single space is
    larger; this limit does not affect the results.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    closing_words: int = 5
    candidate_share: float = 0.45
    block_passages: int = 512
    sample_passages: int = 4096
    common_terms: int = 2048
    retained: float = 0.5
    pass_bytes: int = 96 << 20


@dataclass(frozen=True, eq=False)
class BenchmarkItem:
    """A benchmark item and its answer, as word hashes."""

    item_id: int | None
    words: list[int]
    answer: list[int]

    def check(
        self, text: np.ndarray, hits: Sequence[int], settings: LeakSettings
    ) -> dict | None:
        """Return the best leak among windows of `text` overlapping a passage at `hits`, if any."""
        size = len(self.words)
        stride = math.ceil(size / 2)
        window_size = 2 * size
        starts = {
            start
            for hit in hits
            for start in range(
                max(hit - window_size + stride, 0) // stride * stride,
                hit + PASSAGE_WORDS,
                stride,
            )
        }
        min_threshold = min(settings.min_overlap, settings.min_overlap_with_answer)
        min_matches = max(min_threshold * size, min(settings.min_words, size))
        leaks = []
        for start in starts:
            window = text[start : start + window_size].tolist()
            if sum(map(set(window).__contains__, self.words)) < min_matches:
                continue
            lcs_length = common_subsequence_length(self.words, window)
            answer_found = self._is_answered(
                text[start : start + window_size + HALF + len(self.answer)]
            )
            threshold = (
                settings.min_overlap_with_answer
                if answer_found
                else settings.min_overlap
            )
            if lcs_length >= min_matches and lcs_length / size >= threshold:
                leaks.append((lcs_length / size, answer_found))
        return (
            dict(zip(LEAK_TYPE.names, (self.item_id, *max(leaks)))) if leaks else None
        )

    def _is_answered(self, window: np.ndarray) -> bool:
        starts = np.flatnonzero(window == self.answer[0])
        return any(
            window[i : i + len(self.answer)].tolist() == self.answer for i in starts
        )


@dataclass(frozen=True)
class _PassageBlock:
    """A block of benchmark passages: its latent space, and each passage's item and thresholds."""

    space: LatentSpace
    items: Sequence[BenchmarkItem]
    min_cosines: np.ndarray
    max_norms: np.ndarray


class _AnchorIndex:
    """An index of each item's highest-IDF n-gram, which any verbatim copy must contain."""

    def __init__(self, items: Iterable[BenchmarkItem], idf: np.ndarray):
        self._items = defaultdict(list)
        anchors_by_width = defaultdict(list)
        for item in items:
            hashes, width = np.array(item.words, np.uint64), min(
                len(item.words), ANCHOR_WORDS
            )
            offset = int(
                np.convolve(idf[terms_of(hashes)], np.ones(width), "valid").argmax()
            )
            anchor = ngram_hashes(hashes, width)[offset]
            self._items[width, int(anchor)].append((item, offset))
            anchors_by_width[width].append(anchor)
        self._runs = {
            width: Vocabulary(np.array(anchors))
            for width, anchors in anchors_by_width.items()
        }

    def search(self, words: Words) -> Iterator[tuple[int, BenchmarkItem, int]]:
        """Yield the text index, item and word offset of every verbatim copy."""
        for width, vocabulary in self._runs.items():
            flat_positions, anchor_ids = vocabulary.find(
                ngram_hashes(words.hashes, width)
            )
            text_indices = np.searchsorted(words.offsets, flat_positions, "right") - 1
            positions = flat_positions - words.offsets[text_indices]
            anchors = vocabulary.hashes[anchor_ids]
            for text_idx, position, anchor in zip(
                text_indices.tolist(), positions.tolist(), anchors.tolist()
            ):
                for item, offset in self._items[width, anchor]:
                    start = position - offset
                    end = position - offset + len(item.words)
                    if start >= 0 and words[text_idx][start:end].tolist() == item.words:
                        yield text_idx, item, start


@dataclass(frozen=True)
class _Retriever:
    """Searches several blocks in one pass, tokenizing and weighting each text only once."""

    blocks: Sequence[_PassageBlock]
    anchors: _AnchorIndex
    idf: np.ndarray
    settings: LeakSettings

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        halves, hits = Halves.of(words), defaultdict(list)
        norms = halves.norms(self.idf)
        for block in self.blocks:
            for row, query in block.space.search(
                halves, norms, block.min_cosines, block.max_norms
            ):
                hits[halves.owners[row], block.items[query]].append(
                    int(halves.places[row]) * HALF
                )
        for text_idx, item, position in self.anchors.search(words):
            hits[text_idx, item].append(position)
        leaks_per_text = [[] for _ in range(len(texts))]
        for (text_idx, item), positions in hits.items():
            if leak := item.check(words[text_idx], positions, self.settings):
                leaks_per_text[text_idx].append(leak)
        return pa.array(leaks_per_text, pa.list_(LEAK_TYPE))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id`, `overlap` and `answer_found` for each leak.

    `benchmark` has `item_id`, `text` and an optional `answer` column. Matching ignores case and
    punctuation, and texts are never truncated. Documents and items that are null or have no words
    never match, null ids are preserved, and duplicate rows produce a single leak. The result is
    empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    weights = TermWeights.count(texts)
    sample = sample_passages(texts, weights, settings.sample_passages)
    leak_dfs = [
        create_small_dataframe(
            spark, [], f"doc_id bigint, text_hash bigint, {LEAK_FIELDS}"
        )
    ]
    for blocks in _batch_blocks_by_size(
        _build_passage_blocks(benchmark, sample, weights, settings), settings.pass_bytes
    ):
        anchors = _AnchorIndex(
            {item for block in blocks for item in block.items}, weights.idf
        )
        retriever = _Retriever(blocks, anchors, weights.idf, settings)
        leaks_udf = make_batch_udf(
            spark, retriever.leaks, f"array<struct<{LEAK_FIELDS}>>"
        )
        leaks = texts.select("doc_id", text_hash(), leaks_udf("text").alias("leaks"))
        leak_dfs.append(stage(leaks.select("doc_id", "text_hash", inline("leaks"))))
    max_exprs = (F.max(name).alias(name) for name in ("overlap", "answer_found"))
    return union_all(leak_dfs).groupBy("doc_id", "text_hash", "item_id").agg(*max_exprs)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `contaminated`, sorted `item_ids` and max `overlap` per `docs` row, joined by id."""
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaked_id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    join_condition = col("doc_id").eqNullSafe(col("leaked_id"))
    joined = docs.select("doc_id").join(
        broadcast_if_small(stage(leaks_by_doc)), join_condition, "left"
    )
    return joined.select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak."""
    return drop_rejected(docs, find_leaks(docs, benchmark, settings))


def _build_passage_blocks(
    benchmark: DataFrame,
    sample: DataFrame,
    weights: TermWeights,
    settings: LeakSettings,
) -> Iterator[_PassageBlock]:
    item_blocks = _assign_item_blocks(benchmark, settings.block_passages)
    for block_id in range(item_blocks.agg(F.max("block") + 1).first()[0] or 0):
        block = item_blocks.filter(col("block") == block_id).toArrow().sort_by("first")
        terms, counts = flatten_lists(block["terms"])
        items = np.repeat(
            list(_items(block, settings)), counts // PASSAGE_WORDS
        ).tolist()
        passages = terms.reshape(-1, PASSAGE_WORDS)
        space = LatentSpace.fit(
            passages, sample, weights, settings.common_terms, settings.retained
        )
        fill_ratios = (passages != NO_TERM).mean(axis=1)
        verbatim_cosines = np.linalg.norm(space.queries, axis=1) * np.sqrt(fill_ratios)
        max_norms = (
            passage_norms(passages, weights.idf) / np.sqrt(fill_ratios)
        ).astype(np.float32)
        yield _PassageBlock(
            space, items, settings.candidate_share * verbatim_cosines, max_norms
        )


def _batch_blocks_by_size(
    blocks: Iterable[_PassageBlock], max_bytes: int
) -> Iterator[list[_PassageBlock]]:
    batch = []
    for block in blocks:
        if batch and sum(b.space.nbytes for b in (*batch, block)) > max_bytes:
            yield batch
            batch = []
        batch.append(block)
    if batch:
        yield batch


def _assign_item_blocks(benchmark: DataFrame, block_passages: int) -> DataFrame:
    """Return one row per `block` and item, with its `words`, `answer` and `terms` in that block.

    Passages are indexed in sorted item order, so block assignment does not depend on partitioning.
    `first` is the global index of an item's first passage.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    distinct_items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    split_udf = make_batch_udf(
        distinct_items.sparkSession,
        _split_into_passages,
        "struct<words: array<bigint>, terms: array<int>>",
    )
    items = distinct_items.orderBy(*distinct_items.columns).select(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("place"),
        "*",
    )
    items = items.withColumns(
        {"text": split_udf("text"), "answer": split_udf("answer")["words"]}
    )
    items = items.select("part", "place", "item_id", "text.*", "answer")
    items = stage(
        items.withColumn("passages", expr(f"size(terms) div {PASSAGE_WORDS}"))
    )

    def count_preceding_passages(window):
        return F.sum("passages").over(window) - col("passages")

    partitions = items.groupBy("part").agg(F.sum("passages").alias("passages"))
    partitions = partitions.select(
        "part", count_preceding_passages(Window.orderBy("part")).alias("earlier")
    )
    first_passage = col("earlier") + count_preceding_passages(
        Window.partitionBy("part").orderBy("place")
    )
    items = (
        items.filter("passages > 0")
        .join(broadcast(partitions), "part")
        .withColumn("first", first_passage)
    )
    block_bounds = (
        expr(f"({end}) div {block_passages}")
        for end in ("first", "first + passages - 1")
    )
    items = items.withColumn("block", explode(sequence(*block_bounds)))
    offset = (col("block") * block_passages - col("first")) * PASSAGE_WORDS
    start = greatest(offset, lit(0))
    end = offset + block_passages * PASSAGE_WORDS
    terms = F.slice("terms", (start + 1).cast("int"), (end - start).cast("int")).alias(
        "terms"
    )
    return stage(items.select("block", "first", "item_id", "words", "answer", terms))


def _split_into_passages(texts: pa.Array) -> pa.StructArray:
    """Return each text's word hashes and its terms, split evenly into flattened padded passages."""
    words = Words.of(texts)
    passage_counts = -(-words.counts // PASSAGE_WORDS)
    sizes, remainders = np.divmod(
        np.repeat(words.counts, passage_counts),
        np.repeat(passage_counts, passage_counts),
    )
    sizes += positions_within_groups(passage_counts) < remainders
    terms = np.full((len(sizes), PASSAGE_WORDS), NO_TERM, np.int32)
    terms[np.arange(PASSAGE_WORDS) < sizes[:, None]] = terms_of(words.hashes)
    return struct_array(
        words=list_array(words.hashes.view(np.int64), words.counts),
        terms=list_array(terms.ravel(), passage_counts * PASSAGE_WORDS),
    )


def _items(block: pa.Table, settings: LeakSettings) -> Iterator[BenchmarkItem]:
    for item_id, *hash_lists in zip(
        block["item_id"].to_pylist(), block["words"], block["answer"]
    ):
        words, answer = (
            hashes.values.to_numpy().view(np.uint64).tolist() for hashes in hash_lists
        )
        yield BenchmarkItem(item_id, words, answer or words[-settings.closing_words :])

"""Exact top-k inner product search, pruned with multi-resolution segment statistics.

When two vectors are split into segments, their squared distance d^2 is at least the sum over the
segments of length * ((difference of means)^2 + (difference of standard deviations)^2). Since
dot(q, x) = (|q|^2 + |x|^2 - d^2) / 2, the inner product of the two vectors' statistics is an upper
bound on the score. Bounds are evaluated from coarse to fine, and a pair is pruned as soon as one
fails to exceed the query's current k-th best score.

Queries and candidates are both hash-partitioned into blocks, and each pair of blocks (a tile) is a
task of bounded size. Nothing is broadcast or collected.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from shelfcast.cluster import stage
from shelfcast.llm.batches import flatten_lists
from shelfcast.llm.words import positions_within_groups

QUERIES_PER_BATCH = 256
CANDIDATES_PER_BATCH = 2048
# If more than this fraction of a batch's pairs remain, a dense matmul is faster than gathering them.
DENSITY_THRESHOLD = 0.04
# Bounds are loosened by this fraction of |q| |x|, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9
NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query.

    Both inputs need a `vec_id` and an integer `vector` whose inner products fit in 64 bits. The
    output columns are `query_id`, `rank` (1-based), `vec_id` and `score`.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than `k`
    candidates, all are returned. Rows with a null id, vector or component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_valid_vectors(queries)
    candidates = _deduplicate_valid_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_cols = 1 + candidates.count() // block_rows
    grid_rows = max(
        1 + queries.count() // block_rows, math.ceil(parallelism / grid_cols)
    )

    def group_by_tile(
        rows: DataFrame,
        num_blocks: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ):
        first_tile = pmod(xxhash64("vec_id"), lit(num_blocks)) * stride
        tile_ids = sequence(
            first_tile,
            first_tile + (num_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        replicated_df = rows.withColumn("tile", explode(tile_ids)).repartition(
            2 * grid_rows * grid_cols, "tile"
        )
        return replicated_df.groupBy("tile")

    tiles = group_by_tile(queries, grid_rows, grid_cols, grid_cols, 1).cogroup(
        group_by_tile(candidates, grid_cols, 1, grid_rows, grid_cols)
    )
    search_fn = partial(_search_tile, k=k, segment_lengths=tuple(segment_lengths))
    matches_df = tiles.applyInArrow(
        search_fn, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute per-vector segment statistics whose inner products upper-bound those of `vectors`."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        length
    )
    return np.column_stack(
        [statistics, math.sqrt(ROUNDING_TOLERANCE) * np.linalg.norm(padded, axis=1)]
    )


def _deduplicate_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    rows = rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return stage(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, *, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    top_scores = np.full((len(query_ids), min(k, len(candidate_ids))), NO_SCORE)
    top_ids = np.zeros_like(top_scores)
    if top_scores.size:
        query_levels, candidate_levels = _build_resolution_levels(
            queries, candidates, segment_lengths
        )
        for start in range(0, len(query_ids), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            batch_levels = [level[batch] for level in query_levels]
            _scan(
                query_ids[batch],
                batch_levels,
                candidate_ids,
                candidate_levels,
                top_scores[batch],
                top_ids[batch],
            )
    has_score = top_scores > NO_SCORE
    result_query_ids = np.repeat(query_ids, has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": top_ids[has_score],
            "score": top_scores[has_score],
        }
    )


def _build_resolution_levels(
    queries: pa.Table, candidates: pa.Table, segment_lengths: Sequence[int]
) -> list[list]:
    """For each input, return its segment statistics from coarse to fine, then its full vectors."""
    flattened = [flatten_lists(table["vector"]) for table in (queries, candidates)]
    num_dims = max(1, *(sizes.max() for _, sizes in flattened))
    matrices = [np.zeros((len(sizes), num_dims), np.int64) for _, sizes in flattened]
    for matrix, (values, sizes) in zip(matrices, flattened):
        matrix[np.arange(num_dims) < sizes[:, None]] = values
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    if score_bound >= 2.0**63:
        raise ValueError("inner products of these vectors do not fit 64 bits")
    exact_dtype = float if score_bound < 2.0**52 else np.int64
    return [
        [
            *(segment_statistics(matrix, length) for length in segment_lengths),
            matrix.astype(exact_dtype),
        ]
        for matrix in matrices
    ]


def _scan(
    query_ids,
    query_levels: list,
    ids,
    candidate_levels: list,
    top_scores: np.ndarray,
    top_ids: np.ndarray,
) -> None:
    """Scan the candidates in batches, updating `top_scores` and `top_ids` in place.

    Candidates are sorted by id, so a later one must score strictly higher to displace a match.
    """
    start, k = 0, top_scores.shape[1]
    while start < len(ids):
        batch = slice(start, start + min(max(start, k + 1), CANDIDATES_PER_BATCH))
        active_mask = query_ids[:, None] != ids[batch]
        for query_level, candidate_level in zip(query_levels, candidate_levels):
            products = _products(query_level, candidate_level[batch], active_mask)
            active_mask &= products > top_scores[:, -1:]
        rows, columns = np.nonzero(active_mask)
        query_indices = np.concatenate([np.repeat(np.arange(len(top_scores)), k), rows])
        merged_scores = np.concatenate(
            [top_scores.ravel(), products[active_mask].astype(np.int64)]
        )
        order = np.lexsort((~merged_scores, query_indices))[
            positions_within_groups(np.bincount(query_indices)) < k
        ]
        top_ids[:] = np.concatenate([top_ids.ravel(), ids[batch][columns]])[
            order
        ].reshape(-1, k)
        top_scores[:] = merged_scores[order].reshape(-1, k)
        start = batch.stop


def _products(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return pairwise inner products of rows. Only entries in the `wanted` mask are guaranteed."""
    if np.count_nonzero(wanted) > DENSITY_THRESHOLD * wanted.size:
        return left @ right.T
    rows, columns = np.nonzero(wanted)
    products = np.zeros(wanted.shape, left.dtype)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products

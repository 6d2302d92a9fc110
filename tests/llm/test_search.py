import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from shelfcast.llm import search
from shelfcast.llm.queries import nearest_vectors
from shelfcast.llm.queries_sql import NEAREST_VECTORS
from shelfcast.llm.search import quantize, segment_statistics, top_k
from tests.llm.texts import make_df
from tests.support import assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict, query_ids, k):
    neighbors = set()
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], x))
            for vec_id, x in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbors |= {
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        }
    return neighbors


def test_upper_bounds_hold_and_tighten_with_shorter_segments():
    vectors = np.random.default_rng(0).integers(-40, 40, (60, 32))
    levels = [*(segment_statistics(vectors, length) for length in (16, 4, 2)), vectors]
    assert (np.diff([level @ level.T for level in levels], axis=0) <= 1e-6).all()


def test_top_k_matches_brute_force_with_multiple_blocks_and_ties(spark):
    rows = np.random.default_rng(1).integers(-2, 3, (600, 7))
    rows[::3] = rows[0]
    vectors = dict(enumerate(rows.tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    actual = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 9, block_rows=140
    ).collect()
    assert set(map(tuple, actual)) == brute_force_knn(vectors, range(0, 600, 4), 9)


def test_prunes_most_smooth_vectors_without_losing_recall(monkeypatch):
    rows = np.random.default_rng(2).integers(-3, 4, (4000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": range(4000), "vector": rows.tolist()})
    unpruned_counts = []
    original_products = search._products

    def products_spy(left, right, mask):
        unpruned_counts.append(mask.sum() * (left.shape[1] == 64))
        return original_products(left, right, mask)

    monkeypatch.setattr(search, "_products", products_spy)
    actual = search._search_tile(
        table[:10], table, k=5, segment_lengths=(16, 4, 2)
    ).to_pylist()
    expected = brute_force_knn(dict(enumerate(rows.tolist())), range(10), 5)
    assert {tuple(row.values()) for row in actual} == {
        (q, vec_id, s) for q, _, vec_id, s in expected
    }
    assert sum(unpruned_counts) < 0.03 * 10 * 4000


def test_handles_edge_case_rows(spark):
    large_value = 2**30 + 1
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [5],
        4: [1, 1, 9],
        5: [large_value, 1],
        -6: [large_value, 2],
    }
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (3, [7]),
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
    ]
    df = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"tile": lit("x"), "score": lit("y")}
    )
    assert set(map(tuple, top_k(df, df, 20).collect())) == brute_force_knn(
        valid_vectors, valid_vectors, 20
    )
    assert (
        top_k(df, df.limit(0), 3).collect() == top_k(df.limit(0), df, 3).collect() == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[-0.001, 0.5, 0.99], [math.nan], [-math.inf], [None], None]
    rows = (
        make_df(spark, zip(vectors), "x array<float>")
        .select(quantize(col("x"), 64))
        .collect()
    )
    assert [row[0] for row in rows] == [[-1, 32, 63], None, None, None, None]


def test_nearest_vectors_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        nearest_vectors(spark, corpus_dir), run_sql(NEAREST_VECTORS, corpus_dir)
    )

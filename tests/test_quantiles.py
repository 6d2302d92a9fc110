"""Test that bin edges meet their rank error bound when values span multiple tasks and buffers."""

import numpy as np

from shelfcast.operators import quantiles
from tests.support import get_operator_row_counts


def test_bin_edges_have_bounded_sketch_size_and_rank_error(spark, monkeypatch):
    for name, value in {
        "POINTS": 200,
        "SORTED_ROWS": 15_000,
        "MERGED_TASKS": 2,
    }.items():
        monkeypatch.setattr(quantiles, name, value)
    df = spark.range(0, 110_003, 1, 5).selectExpr(
        "double(id) as rising",
        "double(if(id % 3 = 0, null, hash(id))) as scattered",
        "double(if(id % 10 < 7, 5, id % 1000)) as tied",
        "double(if(id = 77, 1, null)) as single",
    )
    edges_df = quantiles.bin_edges(df, iter, df.columns, 8)
    input_table = df.toArrow()
    edge_rows = edges_df.collect()
    assert len(edge_rows) == 4 * 7
    for row in edge_rows:
        values = input_table[row.feature].drop_null().to_numpy()
        assert row.n_values == len(values) and row.edge in values
        assert np.mean(values < row.edge) <= row.edge_no / 8 + 2 / 200
        assert np.mean(values <= row.edge) >= row.edge_no / 8
    assert (
        0
        < sum(get_operator_row_counts(edges_df, "MapInArrow", "pythonNumRowsReceived"))
        <= 4 * 10 * 200
    )

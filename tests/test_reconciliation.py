"""Test forecast reconciliation against a dense least-squares solution."""

import numpy as np

from shelfcast.cluster import create_small_dataframe, stage
from shelfcast.operators import reconciliation


def test_reconcile_stages_one_row_per_series_and_solves_each_day(spark, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(reconciliation, "stage", stage_spy)
    series = [("s", "a", "sa"), ("s", "b", "sb"), ("t", "a", "ta"), ("t", "c", "tc")]
    groups = sorted({group for row in series for group in enumerate(row, 1)})
    values = np.random.default_rng(0).uniform(0, 9, (len(groups), 3))
    base_rows = [
        (*groups[group], 10 + day, value)
        for (group, day), value in np.ndenumerate(values)
    ]
    reconciled_df = reconciliation.reconcile(
        create_small_dataframe(
            spark,
            base_rows,
            "level_id int, group_key string, d int, base_forecast double",
        ),
        create_small_dataframe(
            spark, series, "store_id string, item_id string, id string"
        ),
        ["store_id", "item_id", "id"],
    )
    summing_matrix = np.array(
        [[row[level - 1] == key for row in series] for level, key in groups], float
    )
    weights = summing_matrix.sum(axis=1, keepdims=True) ** -0.5
    expected = (
        summing_matrix @ np.linalg.lstsq(summing_matrix * weights, values * weights)[0]
    )
    actual = [row.forecast for row in sorted(reconciled_df.collect())]
    np.testing.assert_allclose(actual, expected.ravel(), atol=1e-4)
    assert staged_dfs[-1].count() == len(series)

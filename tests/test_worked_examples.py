"""Tests against hand-calculated results for three series over four days."""

import pytest

from shelfcast.cluster import create_small_dataframe
from shelfcast.operators.hierarchy import daily_totals
from shelfcast.operators.histories import Histories
from shelfcast.operators.level_features import (
    LevelWindows,
    attach_levels,
    level_statistics,
)
from shelfcast.operators.reconciliation import reconcile

LEVELS = ["constant_id", "item_id", ("store_id", "item_id")]
TWO_DAY_MEANS = LevelWindows(["sold"], ["mean"], LEVELS, shift=1, frames=[2])


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        (0, "a1", "a", "1", [1, 2, 3, 4], [1, 2, 3, 4], [1.0, 1.0, 2.0, 2.0]),
        (0, "a2", "a", "2", [2, 3], [10, None], [None, 4.0]),
        (0, "b1", "b", "1", [1, 3, 4], [None, 6, 0], [0.5, 0.5, 0.5]),
    ]
    schema = """constant_id int, id string, item_id string, store_id string,
        d array<int>, sold array<int>, sell_price array<double>"""
    return Histories(create_small_dataframe(spark, rows, schema), [1, 2, 3, 4], 2)


def test_daily_totals_count_rows_and_treat_nulls_as_zero(chain):
    rows = (
        daily_totals(chain, ["sold", "sell_price"], LEVELS).filter("d <= 2").collect()
    )
    assert sorted(rows) == [
        (1, "0", 1, 2, 1, 1.5),
        (1, "0", 2, 2, 12, 1.0),
        (2, "a", 1, 1, 1, 1.0),
        (2, "a", 2, 2, 12, 1.0),
        (2, "b", 1, 1, 0, 0.5),
        (3, "1/a", 1, 1, 1, 1.0),
        (3, "1/a", 2, 1, 2, 1.0),
        (3, "1/b", 1, 1, 0, 0.5),
        (3, "2/a", 2, 1, 10, 0.0),
    ]


def test_group_rolling_windows_skip_missing_days(chain):
    rows = level_statistics(chain, TWO_DAY_MEANS).filter("d = 4").collect()
    means = {row.group_key: row.sold_mean_r2s1 for row in rows}
    assert means == {"0": 10.5, "a": 7.5, "b": 3.0, "1/a": 2.5, "1/b": 3.0}


def test_attach_levels_adds_matching_group_statistics_to_each_row(chain):
    enriched_histories, features = attach_levels(chain, TWO_DAY_MEANS)
    assert sorted(
        enriched_histories.feature_rows(features, days=range(3, 5)).collect()
    ) == [
        ("a1", 3, 6.5, 6.5, 1.5),
        ("a1", 4, 10.5, 7.5, 2.5),
        ("a2", 3, 6.5, 6.5, None),
        ("b1", 3, 6.5, None, None),
        ("b1", 4, 10.5, 3.0, 3.0),
    ]


def test_reconcile_distributes_discrepancy_between_levels_by_weight(spark, chain):
    base_forecasts = [
        (1, "0", 5, 12.0),
        (2, "a1", 5, 1.0),
        (2, "a2", 5, 2.0),
        (2, "b1", 5, 3.0),
    ]
    base_forecasts = create_small_dataframe(
        spark,
        base_forecasts,
        "level_id int, group_key string, d int, base_forecast double",
    )
    rows = reconcile(base_forecasts, chain.series, ["constant_id", "id"]).collect()
    expected = {"0": 9, "a1": 2, "a2": 3, "b1": 4}
    assert {row.group_key: row.forecast for row in rows} == pytest.approx(
        expected, abs=1e-4
    )

"""Test WRMSSE against hand-computed values, training on days 1-6 and holding out days 7-8."""

import math

import pytest

from shelfcast.cluster import checkpoint
from shelfcast.operators.forecasts import Forecasts
from shelfcast.operators.metric import Metric
from shelfcast.schema import LEVELS
from shelfcast.sources.tables import Workspace

MISSING_ROW = None
# (item, store) -> (price, units sold on days 1-8, forecast for days 7-8)
SERIES_DATA = {
    ("A", "S1"): (1.0, [0, 0, 2, 4, 2, 4, 3, 5], [3, 3]),
    ("A", "S2"): (2.0, [1, 0, 1, 0, 1, 0, 1, 0], [0, 1]),
    ("B", "S1"): (2.0, [MISSING_ROW, MISSING_ROW, MISSING_ROW, 0, 3, 0, 0, 3], [0, 0]),
    ("B", "S2"): (5.0, [0, 0, 0, 0, 0, 0, 0, 1], [0, 0]),
}


def make_panel(spark, series_data):
    rows = [
        (item, store, day, units, price, ([0] * 6 + forecast)[day - 1])
        for (item, store), (price, sales, forecast) in series_data.items()
        for day, units in enumerate(sales, 1)
        if units is not MISSING_ROW
    ]
    schema = "item_id string, store_id string, d int, sold int, sell_price double, forecast int"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*",
        "0 as constant_id",
        "item_id || store_id as id",
        "item_id as dept_id",
        "'all' as cat_id",
        "store_id as state_id",
    )


@pytest.fixture(scope="module")
def panel(spark):
    return checkpoint(make_panel(spark, SERIES_DATA))


@pytest.fixture(scope="module")
def metric(spark, panel):
    """Save the metric and reload it without the panel, as a downstream job would."""
    saved_df = (
        Workspace(spark).table("metric").save(Metric.prepare(panel, cutoff=7).table())
    )
    return Metric.from_table(saved_df)


def test_bottom_level_scores_match_hand_computed_values(panel, metric):
    scores_df = metric.group_scores(Forecasts.from_rows(panel, [7, 8], "x")).filter(
        "level_id = 12"
    )
    assert {
        row.group_key: (row.scale, row.weight, row.rmsse) for row in scores_df.collect()
    } == {
        "S1/A": (4, 0.5, pytest.approx(math.sqrt(0.5))),
        "S2/A": (1, 0.25, 1),
        "S1/B": (9, 0.25, pytest.approx(math.sqrt(0.5))),
        "S2/B": (0, 0, math.inf),
    }


def test_level_scores_and_wrmsse_match_hand_computed_values(panel, metric):
    levels_by_score = {
        1.849609: (1, 4),
        2.051777: (2, 3, 6, 8),
        0.700833: (5, 10),
        0.78033: (7, 9, 11, 12),
    }
    scorecard = metric.scorecard(Forecasts.from_rows(panel, [7, 8], "x")).collect()
    expected = {
        level: score for score in levels_by_score for level in levels_by_score[score]
    }
    assert {row.level_id: round(row.score, 6) for row in scorecard} == expected
    assert {round(row.wrmsse, 6) for row in scorecard} == {1.369109}


def test_perfect_forecast_scores_zero(panel, metric):
    perfect = Forecasts.from_rows(
        panel.withColumn("forecast", panel.sold), [7, 8], "perfect"
    )
    assert metric.score(perfect).collect() == [("perfect", 0.0)]


def test_weights_sum_to_one_per_level(metric):
    totals = metric.specification.groupBy("level_id").sum("weight").collect()
    assert [total for _, total in totals] == pytest.approx([1] * len(LEVELS))


def test_degenerate_scales_with_custom_levels(spark):
    series_data = {
        ("gaps", "S"): (
            1.0,
            [2, MISSING_ROW, MISSING_ROW, 2, 2, MISSING_ROW, 1, 1],
            [0, 0],
        ),
        ("flat", "S"): (1.0, [0, 0, 3, 3, 3, 3, 1, 1], [0, 0]),
        ("new", "S"): (1.0, [0, 0, 0, 0, 0, 4, 1, 1], [0, 0]),
    }
    panel = make_panel(spark, series_data)
    metric = Metric.prepare(panel, cutoff=7, levels=[*LEVELS, "id"])
    scores_df = metric.group_scores(Forecasts.from_rows(panel, [7, 8], "x")).filter(
        "level_id = 13"
    )
    assert {row.group_key: (row.scale, row.rmsse) for row in scores_df.collect()} == {
        "gapsS": (2.4, pytest.approx(math.sqrt(1 / 2.4))),
        "flatS": (0, math.inf),
        "newS": (None, None),
    }


def test_duplicate_series_day_key_raises(panel):
    with pytest.raises(Exception, match="a day comes twice for the series AS1"):
        Metric.prepare(panel.union(panel.filter("id = 'AS1' and d = 2")), cutoff=7)

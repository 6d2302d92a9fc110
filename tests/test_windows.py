"""Test lags and rolling statistics against pandas and hand-computed values."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions.arrays import STATISTICS, SeriesBatch
from shelfcast.operators.features import day_features, training_view
from shelfcast.operators.histories import Histories
from shelfcast.operators.windows import Difference, Lag, Rolling

UNITS = st.integers(-1, 30).map(lambda units: np.nan if units < 0 else float(units))
SERIES = st.lists(st.lists(UNITS, max_size=25), min_size=1, max_size=4)


def make_series_batch(series: list[list[float]]) -> SeriesBatch:
    return SeriesBatch(
        np.array([len(values) for values in series]), {"x": np.concatenate(series)}
    )


@settings(deadline=None, database=None, max_examples=200)
@given(SERIES, st.sampled_from(STATISTICS), st.integers(1, 9), st.integers(-4, 4))
def test_rolling_statistics_match_pandas(series, statistic, window_size, shift):
    def aggregate_window(values: list[float], end: int) -> float:
        window = pd.Series(values[max(end - window_size, 0) : max(end, 0)], dtype=float)
        is_undefined = statistic in ("skew", "kurt") and window.nunique() == 1
        return (
            np.nan
            if window.count() < window_size or is_undefined
            else window.agg(statistic)
        )

    expected = [
        aggregate_window(values, n + 1 - shift)
        for values in series
        for n in range(len(values))
    ]
    actual = Rolling("x", window_size, shift, statistic).evaluate(
        make_series_batch(series)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@settings(deadline=None, database=None)
@given(SERIES, st.integers(-30, 30))
def test_lags_do_not_cross_series_boundaries(series, offset):
    expected = np.concatenate(
        [pd.Series(values, dtype=float).shift(offset) for values in series]
    )
    np.testing.assert_array_equal(
        Lag("x", offset).evaluate(make_series_batch(series)), expected
    )


def test_outlier_does_not_cause_precision_loss_in_later_windows():
    means = Rolling("x", 2, 0).evaluate(make_series_batch([[1e18, 0.25, 0.5, 0.75]]))
    assert means[2:].tolist() == [0.375, 0.625]


def test_unknown_statistic_raises():
    with pytest.raises(ValueError, match="unknown statistic mode"):
        Rolling("x", 3, 1, "mode")


def test_computes_features_from_unsorted_long_rows(spark):
    values = [0, 0, 3, 6, 0, 9, None, 3]
    rows = [(name, day, value) for day, value in enumerate(values, 1) for name in "ab"][
        ::-1
    ]
    long_df = spark.createDataFrame(rows, "id string, d int, x int")
    histories = Histories.from_rows(long_df, ["x"], ["id"])
    features = {
        "lead": Lag("x", -1),
        "change": Difference("x", 3),
        "mean": Rolling("x", 3, 1),
    }
    result = (
        histories.feature_rows(features)
        .where("id = 'b'")
        .orderBy("d")
        .toArrow()
        .to_pydict()
    )
    assert result["lead"] == [0, 3, 6, 0, 9, None, 3, None]
    assert result["change"] == [None, None, None, 6, 0, 6, None, 3]
    assert result["mean"] == [None, None, None, 1, 3, 3, 5, None]


def test_first_sale_ignores_holdout_sales(spark):
    sales = {
        "launched": [0, 0, 2, 0],
        "holdout only": [0, 0, 0, 5],
        "never": [0, None, 0, 0],
    }
    rows = [
        (name, day, units)
        for name in sales
        for day, units in enumerate(sales[name], 10)
    ]
    long_df = spark.createDataFrame(rows, "id string, d int, sold int")
    view = training_view(Histories.from_rows(long_df, ["sold"], ["id"]), cutoff=13)
    assert {
        row.id: (row.first_sale, row.d, row.sold) for row in view.series.collect()
    } == {
        "launched": (12, [12, 13], [2, None]),
        "holdout only": (None, [10, 11, 12, 13], [0, 0, 0, None]),
        "never": (None, [10, 11, 12, 13], [0, None, 0, None]),
    }


def test_day_features_at_year_boundary(spark):
    days = [
        (1, "2014-12-29", None),
        (2, "2016-01-03", None),
        (3, "2016-02-29", "Sport"),
    ]
    calendar_df = spark.createDataFrame(
        days, "d int, day string, event_type_2 string"
    ).selectExpr(
        "*",
        "date(day) as date",
        *[
            f"string(null) as {name}"
            for name in ("event_name_1", "event_type_1", "event_name_2")
        ],
        *[f"0 as snap_{state}" for state in ("ca", "tx", "wi")],
    )
    columns = ["wday", "week", "month", "quarter", "year", "mday", "event_tomorrow"]
    assert day_features(calendar_df).orderBy("d").select(columns).collect() == [
        (0, 1, 12, 4, 2014, 29, 0),
        (6, 53, 1, 1, 2016, 3, 1),
        (0, 9, 2, 1, 2016, 29, 0),
    ]

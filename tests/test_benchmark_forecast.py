"""Test that the seasonal naive benchmark forecast explodes only the tail of each series."""

from shelfcast.operators.forecasts import seasonal_naive
from shelfcast.operators.histories import Histories
from shelfcast.schema import ID_COLUMNS
from tests.support import get_operator_row_counts


def test_seasonal_lag_skips_gaps_without_exploding_full_history(spark):
    series_df = spark.range(1, 3).selectExpr(
        *[f"string(id) as {name}" for name in ID_COLUMNS],
        "sequence(2, 1000, int(id)) as d",
    )
    histories = Histories(series_df.selectExpr("*", "d as sold"), range(1, 1001), 1)
    forecast_df = seasonal_naive(histories, [995, 996]).wide.select(
        "id", "d_995", "d_996"
    )
    assert sum(get_operator_row_counts(forecast_df, "Generate")) == 2 * 6
    assert sorted(forecast_df.collect()) == [("1", 967, 968), ("2", None, 940)]

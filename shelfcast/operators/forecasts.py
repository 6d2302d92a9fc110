"""Forecasts in the wide exchange format: one row per forecaster and series."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from shelfcast.cluster import distinct_values
from shelfcast.functions.days import day_label
from shelfcast.operators.histories import Histories
from shelfcast.operators.reshape import melt_days, pivot_days, require_days
from shelfcast.schema import HORIZON, ID_COLUMNS, ROW_KEY

# Forecasters are people or models, so a higher cardinality suggests bad data in the column.
MAX_FORECASTERS = 10_000


@dataclass(frozen=True)
class Forecasts:
    """`wide` has one row per `forecaster` and series, with the id columns and a column per day.

    `forecasters` lists all forecasters to score, including those with no valid rows.
    """

    wide: DataFrame
    forecasters: Sequence[str]

    @classmethod
    def handed_in(cls, submissions_df: DataFrame, series_df: DataFrame) -> "Forecasts":
        """Sum duplicate submission rows and join their hierarchy ids. Unknown ids are dropped."""
        names = distinct_values(submissions_df, "forecaster", MAX_FORECASTERS)
        return cls(
            _aggregate_day_columns(submissions_df, ["forecaster", "id"], "sum").join(
                series_df, "id"
            ),
            names,
        )

    @classmethod
    def from_rows(cls, rows: DataFrame, days: Sequence[int], name: str) -> "Forecasts":
        """Pivot one forecaster's daily rows (id columns, `d` and `forecast`) to wide format."""
        return cls(
            pivot_days(rows, "forecast", days).withColumn("forecaster", lit(name)),
            [name],
        )

    def each_forecaster(self) -> Column:
        """Return an expression that explodes each row into one row per forecaster."""
        return explode(lit(list(self.forecasters)).cast("array<string>"))

    def rows(self) -> DataFrame:
        """Unpivot to one row per forecaster, series and day, dropping null forecasts."""
        long_df = melt_days(self.wide, ["forecaster", *ID_COLUMNS], "forecast")
        return long_df.filter("forecast is not null")

    def blend(self, name: str) -> "Forecasts":
        """Return the unweighted mean of the non-null forecasts per series and day."""
        means_df = _aggregate_day_columns(self.wide, ID_COLUMNS, "avg")
        return Forecasts(means_df.withColumn("forecaster", lit(name)), [name])

    def joined_by(self, other: "Forecasts") -> "Forecasts":
        """Union these forecasts with those of other forecasters so they can be scored together."""
        wide_df = self.wide.unionByName(other.wide, allowMissingColumns=True)
        return Forecasts(wide_df, [*self.forecasters, *other.forecasters])


def seasonal_naive(
    histories: Histories, days: Sequence[int], lag: int = HORIZON
) -> Forecasts:
    """Build the seasonal naive benchmark, which predicts the sales from `lag` rows earlier."""
    lagged_df = histories.series.selectExpr(
        "*", f"array_repeat(null, {lag}) || sold as forecast"
    )
    tail_length = len(histories.days) - bisect_left(
        histories.days, min(days, default=0)
    )
    tail = histories.with_series(lagged_df).skip(
        expr(f"greatest(size(d) - {tail_length}, 0)")
    )
    return Forecasts.from_rows(tail.rows(), days, "benchmark")


def splice_forecasts(
    history_df: DataFrame, forecasts: Forecasts, cutoff: int
) -> DataFrame:
    """Replicate history per forecaster, replacing `sold` with their forecast from the cutoff on."""
    replicated_df = history_df.select(
        forecasts.each_forecaster().alias("forecaster"), *ROW_KEY, "sold"
    )
    predictions_df = forecasts.rows().filter(col("d") >= cutoff)
    return replicated_df.join(predictions_df, ["forecaster", *ROW_KEY], "left").select(
        "forecaster",
        *ROW_KEY,
        when(col("d") < cutoff, col("sold")).otherwise(col("forecast")).alias("sold"),
        col("forecast").isNotNull().alias("is_forecast"),
    )


def _aggregate_day_columns(
    wide_df: DataFrame, keys: Sequence[str], agg_func: str
) -> DataFrame:
    day_columns = map(day_label, require_days(wide_df))
    return wide_df.groupBy(*keys).agg(
        *[expr(f"{agg_func}({name}) as {name}") for name in day_columns]
    )

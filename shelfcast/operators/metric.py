"""WRMSSE: the revenue-weighted root mean squared scaled error over the hierarchy.

For each group at each level:

* `scale` is the mean squared difference between consecutive training days since its first sale;
* `weight` is its share of revenue over the last 28 training days;
* `rmsse` is the square root of the ratio of its mean squared forecast error to its scale.

A level's score is the sum of weight times rmsse, and WRMSSE is the mean of the level scores. Every
day present in the panel is included; a group with no rows on a day counts as having zero sales.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    zip_with,
)

from shelfcast.cluster import checkpoint, collect_bounded
from shelfcast.functions import arrays, measures
from shelfcast.functions.days import day_label, int_array_literal
from shelfcast.operators.forecasts import Forecasts
from shelfcast.operators.hierarchy import group_histories, level_columns, with_groups
from shelfcast.operators.histories import Histories
from shelfcast.operators.reshape import pivot_days
from shelfcast.schema import CUTOFF, GROUP_KEY, LEVELS, Level

WEIGHT_DAYS = 28
METRIC_FIELDS = (
    "first_day int, scale double, revenue double, weight double, actuals array<bigint>"
)


@dataclass(frozen=True)
class Metric:
    """Precomputed scoring inputs: each group's `scale`, `weight` and `actuals` for `days`."""

    specification: DataFrame
    days: Sequence[int]
    levels: Sequence[Level] = LEVELS

    @classmethod
    def prepare(
        cls,
        panel: Histories | DataFrame,
        cutoff: int = CUTOFF,
        levels: Sequence[Level] = LEVELS,
        target: str = "sold",
    ) -> "Metric":
        """Build the metric from a packed or long panel with both training and holdout days."""
        if isinstance(panel, DataFrame):
            id_cols = level_columns(["id", *levels])
            panel = Histories.from_rows(panel, [target, "sell_price"], id_cols)
        return metrics_at(panel, [cutoff], None, levels, target)[cutoff]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Metric":
        """Restore a metric from the saved output of `table`."""
        return cls(df, **json.loads(df.schema["actuals"].metadata["settings"]))

    def table(self) -> DataFrame:
        """Serialize the metric to one table, storing its days and levels in the schema metadata."""
        settings = json.dumps({"days": list(self.days), "levels": self.levels})
        return self.specification.withMetadata("actuals", {"settings": settings})

    def against(self, sales: DataFrame, days: Sequence[int]) -> "Metric":
        """Return a metric with the same scales and weights, and actuals from `sales` for `days`."""
        base_metric = Metric(self.specification.drop("actuals"), days, self.levels)
        wide_df = pivot_days(sales, "sold", days)
        return Metric(
            base_metric._with_sums(base_metric.specification, wide_df, "actuals"),
            days,
            self.levels,
        )

    def errors(self, forecasts: Forecasts) -> DataFrame:
        """Return `actual`, `forecast` and `error` per forecaster, group and holdout day."""
        daily_df = self._aligned(forecasts).select(
            "*", posexplode(int_array_literal(self.days)).alias("slot", "d")
        )
        return daily_df.selectExpr(
            "forecaster",
            *GROUP_KEY,
            "d",
            "actuals[slot] as actual",
            "forecasts[slot] as forecast",
            "actuals[slot] - forecasts[slot] as error",
        )

    def group_scores(self, forecasts: Forecasts) -> DataFrame:
        """Return `mse`, `scale`, `weight` and `rmsse` per forecaster and group."""
        mse = measures.mean_squared_difference(col("actuals"), col("forecasts"))
        return (
            self._aligned(forecasts)
            .select("forecaster", *GROUP_KEY, mse.alias("mse"), "scale", "weight")
            .withColumn("rmsse", measures.scaled_error(col("mse"), col("scale")))
        )

    def level_scores(self, forecasts: Forecasts) -> DataFrame:
        """Return the score per forecaster and level.

        Groups with no weight or rmsse are skipped without renormalizing the remaining weights.
        """
        weighted_rmsse = when(col("weight") > 0, col("weight") * col("rmsse"))
        weighted_df = self.group_scores(forecasts).withColumn("term", weighted_rmsse)
        return weighted_df.groupBy("forecaster", "level_id").agg(
            count("*").alias("n_groups"),
            count("term").alias("n_scored"),
            coalesce(F.sum("term"), lit(0.0)).alias("score"),
        )

    def scorecard(self, forecasts: Forecasts) -> DataFrame:
        """Return the level scores with each forecaster's overall `wrmsse`."""
        wrmsse = avg("score").over(Window.partitionBy("forecaster"))
        return self.level_scores(forecasts).withColumn("wrmsse", wrmsse)

    def score(self, forecasts: Forecasts) -> DataFrame:
        """Return each forecaster's `wrmsse`."""
        level_scores_df = self.level_scores(forecasts)
        return level_scores_df.groupBy("forecaster").agg(avg("score").alias("wrmsse"))

    def _aligned(self, forecasts: Forecasts) -> DataFrame:
        """Replicate the specification per forecaster and add `forecasts`, aligned with `actuals`."""
        expected_df = self.specification.withColumn(
            "forecaster", forecasts.each_forecaster()
        )
        return self._with_sums(
            expected_df, forecasts.wide, "forecasts", by=["forecaster"]
        )

    def _with_sums(
        self,
        groups_df: DataFrame,
        wide_df: DataFrame,
        output_col: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Add an array of each group's daily sums from `wide_df`, treating missing values as 0.

        Series rows contribute to every level; rows from `roll_up` only to their own group.
        """
        day_cols = [day_label(day) for day in self.days]
        sum_exprs = [
            f"coalesce(sum({name}), 0)" if name in wide_df.columns else "0"
            for name in day_cols
        ]
        join_keys = [*by, *GROUP_KEY]
        sums_array = expr(
            f"cast(array({', '.join(sum_exprs)}) as array<double>) as {output_col}"
        )
        keyed_df = (
            wide_df
            if set(GROUP_KEY) <= set(wide_df.columns)
            else with_groups(wide_df, self.levels)
        )
        sums_df = keyed_df.groupBy(*join_keys).agg(sums_array)
        zero_filled = coalesce(output_col, array_repeat(lit(0.0), len(day_cols)))
        return groups_df.join(sums_df.hint("merge"), join_keys, "left").withColumn(
            output_col, zero_filled
        )


def metrics_at(
    histories: Histories,
    cutoffs: Sequence[int],
    horizon: int | None,
    levels: Sequence[Level] = LEVELS,
    target: str = "sold",
) -> dict[int, Metric]:
    """Build a metric for each cutoff from a single roll-up. `horizon` limits each holdout period."""
    histories = histories.checkpointed()
    revenue_sum = coalesce(F.sum(measures.revenue(target)), lit(0.0))
    revenue_by_day = dict(
        collect_bounded(histories.rows().groupBy("d").agg(revenue_sum), "panel days")
    )
    day_axis = np.array(sorted(revenue_by_day), np.int32)
    periods = {
        f"at_{cutoff}": _Period.at(revenue_by_day, cutoff, horizon)
        for cutoff in cutoffs
    }

    def compute_specifications(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            sums = arrays.SeriesBatch.of(chunk)
            dense = sums.on_axis(day_axis, sums.values(target), sums.values("revenue"))
            specifications = {
                name: period.specify(
                    dense[:, 0], dense[:, 1, period.recent].sum(axis=1)
                )
                for name, period in periods.items()
            }
            yield pa.record_batch(
                {key: chunk[key] for key in GROUP_KEY} | specifications
            )

    revenue = zip_with(target, "sell_price", lambda units, price: units * price)
    revenue_histories = histories.with_series(
        histories.series.withColumn("revenue", revenue)
    )
    fields = ", ".join(f"{name} struct<{METRIC_FIELDS}>" for name in periods)
    groups_df = group_histories(revenue_histories, [target, "revenue"], levels).series
    groups_df = groups_df.mapInArrow(
        compute_specifications, f"level_id int, group_key string, {fields}"
    )
    groups_df = checkpoint(groups_df) if len(periods) > 1 else groups_df
    return {
        cutoff: Metric(
            groups_df.select(*GROUP_KEY, f"{name}.*"), periods[name].holdout, levels
        )
        for cutoff, name in zip(cutoffs, periods, strict=True)
    }


@dataclass(frozen=True)
class _Period:
    """A training/holdout split of the panel's days. `recent` selects the days used for weights."""

    training: Sequence[int]
    holdout: Sequence[int]
    recent: slice
    total_revenue: float

    @classmethod
    def at(
        cls, revenue_by_day: Mapping[int, float], cutoff: int, horizon: int | None
    ) -> "_Period":
        days = sorted(
            day for day in revenue_by_day if horizon is None or day < cutoff + horizon
        )
        training = [day for day in days if day < cutoff]
        recent = slice(
            sum(day <= training[-1] - WEIGHT_DAYS for day in training), len(training)
        )
        total_revenue = fsum(revenue_by_day[day] for day in training[recent])
        return cls(training, days[len(training) :], recent, total_revenue)

    def specify(self, units: np.ndarray, revenue: np.ndarray) -> pa.StructArray:
        """Compute `METRIC_FIELDS` per group. All levels normalize by the same total revenue."""
        num_train = len(self.training)
        num_holdout = len(self.holdout)
        history = units[:, :num_train]
        actuals = units[:, num_train : num_train + num_holdout]
        has_sold = np.logical_or.accumulate(history != 0, axis=1)
        first_sale_idx = num_train - has_sold.sum(axis=1)
        never_sold = ~has_sold.any(axis=1)
        scale_mask = has_sold[:, :-1] | never_sold[:, None]
        with np.errstate(invalid="ignore"):
            scale = (np.diff(history) ** 2).sum(
                axis=1, where=scale_mask
            ) / scale_mask.sum(axis=1)
            weight = revenue / self.total_revenue
        columns = {
            "first_day": pa.array(
                np.int32([*self.training, 0])[first_sale_idx], mask=never_sold
            ),
            "scale": arrays.to_nullable_array(scale),
            "revenue": pa.array(revenue),
            "weight": arrays.to_nullable_array(weight),
            "actuals": arrays.to_list_array(actuals, [num_holdout] * len(units)).cast(
                pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

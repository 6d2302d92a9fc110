"""Demand analytics: price elasticity, event and benefit day uplift, and assortment breadth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.operators.hierarchy import level_columns, with_groups
from shelfcast.operators.histories import Histories
from shelfcast.operators.windows import DAYS_PER_WEEK, Lag, Rolling, WeekdayMean
from shelfcast.schema import BENEFIT_FLAGS, GROUP_KEY, Level

BASELINE_WEEKS = 4
# 2 ** 14 buckets give a standard error of 0.8%, and exact counts for small sets.
SKETCH_BITS = 14


def price_changes(histories: Histories, window_size: int = DAYS_PER_WEEK) -> DataFrame:
    """Return each price change with mean sales over `window_size` rows before and starting at it."""
    features_df = histories.feature_rows(
        {
            "old_price": Lag("sell_price", 1),
            "mean_before": Rolling("sold", window_size, 1),
            "mean_after": Rolling("sold", window_size, 1 - window_size),
        },
        keep=["id", "d", "sell_price"],
    )
    sales_change = try_divide("mean_after", "mean_before") - 1
    price_change = try_divide("sell_price", "old_price") - 1
    return features_df.filter("sell_price != old_price").select(
        "id",
        "d",
        "old_price",
        col("sell_price").alias("new_price"),
        "mean_before",
        "mean_after",
        try_divide(sales_change, price_change).alias("elasticity"),
    )


def event_uplift(histories: Histories, calendar_df: DataFrame) -> DataFrame:
    """Compute uplift per event and category against the same weekday of the prior four weeks."""
    event_names = array_distinct(array("event_name_1", "event_name_2"))
    events_df = calendar_df.select(
        "d", explode(event_names).alias("event_name")
    ).dropna()
    baseline = {"baseline": WeekdayMean("sold", BASELINE_WEEKS)}
    return (
        histories.dated(
            histories.feature_rows(baseline, ["cat_id", "d", "sold"]), events_df
        )
        .filter("sold + baseline is not null")
        .groupBy("event_name", "cat_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("sold").alias("units"),
            F.sum("baseline").alias("baseline_units"),
        )
        .withColumn("uplift", try_divide("units", "baseline_units"))
    )


def benefit_day_uplift(panel_df: DataFrame) -> DataFrame:
    """Compare mean sales on each state's benefit days with its other days, per department."""
    state_flag = coalesce(
        *[
            when(col("state_id") == state, col(flag))
            for state, flag in BENEFIT_FLAGS.items()
        ]
    )
    return (
        panel_df.filter(col("state_id").isin(*BENEFIT_FLAGS) & col("sold").isNotNull())
        .withColumn("benefit", state_flag == 1)
        .groupBy("state_id", "dept_id")
        .agg(
            expr("count_if(benefit) as benefit_rows"),
            expr("count_if(not benefit) as other_rows"),
            expr("avg(sold) filter (where benefit) as benefit_mean"),
            expr("avg(sold) filter (where not benefit) as other_mean"),
        )
        .withColumn("uplift", try_divide("benefit_mean", "other_mean"))
    )


def selling_items(weekly_sales_df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return exact `units` and a HyperLogLog count of distinct items sold per group and week.

    Sketches are built once at the finest grain of the levels, then merged for each level.
    """
    grain_columns = level_columns(levels)
    sold_item_hash = when(col("units") > 0, xxhash64("item_id"))
    sketches_df = weekly_sales_df.groupBy(*grain_columns, "wm_yr_wk").agg(
        F.sum("units").alias("units"),
        hll_sketch_agg(sold_item_hash, SKETCH_BITS).alias("items"),
    )
    return (
        with_groups(sketches_df, levels)
        .groupBy(*GROUP_KEY, "wm_yr_wk")
        .agg(
            expr("coalesce(sum(units), 0) as units"),
            hll_sketch_estimate(hll_union_agg("items")).alias("selling_items"),
        )
    )

"""Data quality checks for raw tables and submitted forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, expr, lit, posexplode, when

from shelfcast.cluster import broadcast_if_small
from shelfcast.functions.days import day_label, int_array_literal
from shelfcast.operators.forecasts import Forecasts
from shelfcast.operators.panel import PricedSales
from shelfcast.operators.reshape import require_days
from shelfcast.schema import PRICE_KEY, SERIES_KEY


def count_quality_issues(
    priced_sales: PricedSales, calendar_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Return one row per data quality check with its issue count `n`.

    Sales and prices are each reduced to one row of counts per store and item before the join.
    """
    sales_counts_df = priced_sales.with_priced_slots().selectExpr(
        "id",
        *SERIES_KEY,
        "size(filter(cells, x -> x is null)) as null_cells",
        "size(filter(cells, x -> x > 0)) as selling_days",
        "size(filter(slots, slot -> cells[slot] > 0)) as selling_panel_days",
    )
    weeks_df = calendar_df.selectExpr("wm_yr_wk", "true as known_week").distinct()
    price_counts_df = (
        prices_df.groupBy(*PRICE_KEY, "sell_price")
        .agg(expr("count(*) - 1 as copies"))
        .join(broadcast_if_small(weeks_df, calendar_df.count()), "wm_yr_wk", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) as price_rows"),
            expr("sum(copies) as copies"),
            expr("count_if(sell_price is null) as null_prices"),
            expr("count_if(known_week is null) as unknown_weeks"),
        )
    )
    checks = {
        "null_sales_cells": "sum(null_cells)",
        "series_never_sold": "count_if(selling_days = 0)",
        "series_without_price": "count_if(price_rows is null)",
        "sales_outside_panel": "sum(selling_days - selling_panel_days)",
        "repeated_price_rows": "sum(copies)",
        "null_prices": "sum(null_prices)",
        "prices_of_unknown_series": "sum(price_rows) filter (where id is null)",
        "prices_of_unknown_week": "sum(unknown_weeks)",
    }
    counts_df = sales_counts_df.join(
        price_counts_df, list(SERIES_KEY), "full"
    ).selectExpr(*[f"coalesce({sql}, 0) as {name}" for name, sql in checks.items()])
    return counts_df.unpivot([], list(checks), "check_name", "n")


def find_gaps(priced_sales: PricedSales) -> DataFrame:
    """Return each run of consecutive days missing from the panel, with its kind and lost units.

    Uses gaps and islands: within a run, the day number minus its rank among the series' missing
    days is constant.
    """
    days = priced_sales.days
    missing_slots = array_except(int_array_literal(range(len(days))), "slots")
    leading = F.min("d") == days[0]
    trailing = F.max("d") == days[-1]
    kind = (
        when(leading & trailing, "whole")
        .when(leading, "leading")
        .when(trailing, "trailing")
    )
    return (
        priced_sales.with_priced_slots()
        .select("id", "cells", posexplode(missing_slots).alias("rank", "slot"))
        .withColumn("d", int_array_literal(days)[col("slot")])
        .selectExpr("id", "d", "cells[slot] as sold", "d - rank as run")
        .groupBy("id", "run")
        .agg(
            F.min("d").alias("first_day"),
            F.max("d").alias("last_day"),
            kind.otherwise("inner").alias("gap_kind"),
            expr("coalesce(sum(sold), 0) as units_lost"),
        )
        .drop("run")
    )


def find_forecast_issues(submissions_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return one row per forecaster, id and problem, with its occurrence count `n`."""
    values_sql = f"array({', '.join(map(day_label, require_days(submissions_df)))})"
    received_df = submissions_df.groupBy("forecaster", "id").agg(
        expr("count(*) as n_rows"),
        expr(f"sum(size(filter({values_sql}, x -> x is null))) as nulls"),
        expr(f"sum(size(filter({values_sql}, x -> x < 0))) as negatives"),
    )
    forecaster = Forecasts.handed_in(submissions_df, series_df).each_forecaster()
    expected_df = series_df.select(
        forecaster.alias("forecaster"), "id", lit(True).alias("known")
    )
    checks = {
        "missing": "bigint(n_rows is null)",
        "unknown_id": "if(known, 0, n_rows)",
        "repeated": "if(n_rows > 1, n_rows, 0)",
        "null_value": "nulls",
        "negative_value": "negatives",
    }
    return (
        received_df.join(expected_df, ["forecaster", "id"], "full")
        .selectExpr(
            "forecaster", "id", *[f"{sql} as {name}" for name, sql in checks.items()]
        )
        .unpivot(["forecaster", "id"], list(checks), "problem", "n")
        .filter("n > 0")
    )

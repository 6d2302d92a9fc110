"""Convert between wide format (one column per day) and long format (one row per day)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)

from shelfcast.cluster import union_all
from shelfcast.functions.days import day_label, days_of, int_array_literal
from shelfcast.schema import ID_COLUMNS, SERIES_COLUMNS, InputError

# Scanning thousands of Parquet columns at once is several times slower than scanning them in
# batches ("strips") of a few hundred, and each strip gets its own tasks.
STRIP_DAYS = 500


def require_days(wide_df: DataFrame, first_day: int = 1) -> list[int]:
    """Return a wide table's day numbers from `first_day` on. Raise `InputError` if there are none."""
    days = [day for day in days_of(wide_df.columns) if day >= first_day]
    if not days:
        raise InputError(f"the table has no day column from {day_label(first_day)} on")
    return days


def split_into_day_strips(
    wide_df: DataFrame, id_cols: Sequence[str], days: Sequence[int]
) -> DataFrame:
    """Split each row into strips, where `cells[i]` is the value of `days[strip * STRIP_DAYS + i]`."""

    def select_strip(start: int) -> DataFrame:
        day_cols = ", ".join(day_label(day) for day in days[start : start + STRIP_DAYS])
        return wide_df.selectExpr(
            *id_cols, f"{start // STRIP_DAYS} as strip", f"array({day_cols}) as cells"
        )

    return union_all(select_strip(start) for start in range(0, len(days), STRIP_DAYS))


def melt_days(
    wide_df: DataFrame, id_cols: Sequence[str], value_col: str, first_day: int = 1
) -> DataFrame:
    """Unpivot the day columns into rows, keeping null values. Does not shuffle."""
    days = require_days(wide_df, first_day)
    long_df = split_into_day_strips(wide_df, id_cols, days).select(
        "*", posexplode("cells").alias("slot", value_col)
    )
    day = get(int_array_literal(days), col("strip") * STRIP_DAYS + col("slot"))
    return long_df.select(*id_cols, day.alias("d"), value_col)


def melt_sales(sales_df: DataFrame, first_day: int = 1) -> DataFrame:
    """Unpivot the wide sales table into the seven id columns, `d` and `sold`."""
    long_df = melt_days(sales_df, SERIES_COLUMNS, "sold", first_day)
    return long_df.selectExpr("0 as constant_id", "*")


def pivot_days(
    df: DataFrame, value_col: str, days: Sequence[int], keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Pivot to one row per key with a column for each of `days`. Fails on a duplicate key and day."""
    day_cols = [
        expr(f"max(if(d = {day}, {value_col}, null)) as {day_label(day)}")
        for day in days
    ]
    is_unique = count("*") == size(collect_set("d"))
    in_range_df = df.filter(
        col("d").between(min(days, default=1), max(days, default=0))
    )
    wide_df = in_range_df.groupBy(*keys).agg(is_unique.alias("once"), *day_cols)
    return wide_df.filter(assert_unique_day(col("once"), keys)).drop("once")


def assert_unique_day(is_unique: Column, keys: Sequence[str]) -> Column:
    """Return a predicate that is true where `is_unique` holds and fails the job otherwise."""
    message = concat_ws(" ", lit("a day comes twice for the series"), *keys)
    return when(is_unique, True).otherwise(raise_error(message))


def tail_days(
    wide_df: DataFrame, length: int, keep_other_columns: bool = True
) -> DataFrame:
    """Select the latest `length` day columns, optionally preceded by all non-day columns."""
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    day_cols = [day_label(day) for day in require_days(wide_df)]
    other_cols = [
        name for name in wide_df.columns if keep_other_columns and not days_of([name])
    ]
    return wide_df.select(*other_cols, *day_cols[-length:])

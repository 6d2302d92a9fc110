"""Row selection: day filters, sampling, deduplication and ordered limits."""

from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shelfcast.cluster import (
    checkpoint,
    collect_bounded,
    distinct_values,
    create_small_dataframe,
)
from shelfcast.schema import ROW_KEY

SAMPLING_BUCKETS = 1_000_000


def time_split(df: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split into the rows before `cutoff` and the rows on or after it."""
    return df.filter(col("d") < cutoff), df.filter(col("d") >= cutoff)


def filter_day_range(df: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Return the rows from `first_day` to `last_day`, inclusive."""
    return df.filter(col("d").between(first_day, last_day))


def filter_calendar_days(calendar_df: DataFrame, days: Sequence[int]) -> DataFrame:
    """Filter the calendar to the sorted `days`. The list bounds the result, so it can be broadcast.

    Uses range predicates because Spark propagates the filter to the other side of any join on `d`.
    """
    runs = [
        list(run)
        for _, run in groupby(enumerate(days), lambda entry: entry[1] - entry[0])
    ]
    predicates = [f"d between {run[0][1]} and {run[-1][1]}" for run in runs]
    return calendar_df.filter(" or ".join(predicates) or "false")


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate matching the distinct non-null days or weeks in `column` of `df`."""
    return col(column).isin(distinct_values(df.dropna(subset=column), column))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of `columns` are non-null."""
    return expr(" and ".join(f"{name} is not null" for name in columns))


def sample_predicate(fraction: float, seed: int) -> Column:
    """Return a predicate that samples a `fraction` of rows, based only on the row key and seed."""
    return (
        pmod(xxhash64(*ROW_KEY, lit(seed)), lit(SAMPLING_BUCKETS))
        < fraction * SAMPLING_BUCKETS
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by` values.

    Spark applies the rank limit in each task before the shuffle, so a hot key shuffles only one row
    per task.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(column) for column in order_by])
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, the zero-based row number by `order_by`, without a single-partition sort."""
    partitioned_df = df.repartitionByRange(*order_by)
    tagged_df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    partition_sizes = sorted(
        collect_bounded(tagged_df.groupBy("_range").count(), "partitions")
    )
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (partition_id, offset)
            for (partition_id, _), offset in zip(partition_sizes, offsets)
        ],
        "_range int, _start bigint",
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    joined_df = tagged_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (col("_start") + row_number - 1).alias("position")
    )


def take_first_rows(panel_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows by day and id.

    Whole days are selected with a filter, so only the day where the limit falls needs sorting.
    """
    remaining = limit
    for day, row_count in sorted(
        collect_bounded(panel_df.groupBy("d").count(), "days")
    ):
        if row_count > remaining:
            last_day_df = with_global_position(panel_df.filter(col("d") == day), ["id"])
            partial_day_df = last_day_df.filter(col("position") < remaining).drop(
                "position"
            )
            return panel_df.filter(col("d") < day).unionByName(partial_day_df)
        remaining -= row_count
    return panel_df

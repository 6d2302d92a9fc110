"""Sharding that preserves the corpus's source mixture using proportional stratified interleaving.

Rows are ranked within their source in a seeded random order. Dividing each rank by the source's row
count gives a fractional rank, and sorting by it spreads every source evenly. That order is then
split into equal-sized shards. Both rankings use prefix sums over many small ranges, so no single
task has to process a whole large source or shard. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.cluster import stage

ROWS_PER_RANGE = 500_000
MIN_RANGES = 1024


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, the row's position in its shard. Both are 0-based; slots have no gaps.

    Shard sizes differ by at most one row, and any contiguous range of slots contains each source in
    proportion. Every row is assigned regardless of its text: null sources and keys are treated as
    ordinary values, and duplicate rows get separate slots. Rows with equal keys are ordered by their
    content, so the result does not depend on partitioning. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_ranges = max(MIN_RANGES, df.count() // ROWS_PER_RANGE)
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), source_col).alias("stratum"),
        _hash_to_unit_interval(
            xxhash64(lit(seed), key_col, to_json(struct("*")))
        ).alias("draw"),
        col(key_col).alias("key"),
    )
    ranked_df = _with_group_rank(
        stage(hashed_df), ["stratum"], "draw", "key", num_ranges
    )
    # Give each source its own offset; otherwise all small sources would land in the middle shard.
    fractional_rank = (col("rank") + _hash_to_unit_interval(col("stratum"))) / col(
        "total"
    )
    fractions_df = stage(
        ranked_df.select("row", "stratum", fractional_rank.alias("fraction"))
    )
    shard = expr(f"rank * {num_shards} div total")
    shard_start_rank = expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    sharded_df = _with_group_rank(
        fractions_df, [], "fraction", "stratum", num_ranges
    ).withColumn("shard", shard)
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        col("shard").cast("int"),
        (col("rank") - shard_start_rank).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _with_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_col: str,
    num_ranges: int,
) -> DataFrame:
    """Add each row's 0-based `rank` within its group and the group's row count as `total`.

    Rows are ranked by `order_col`, which should be uniformly distributed over [0, 1).
    """
    df = df.withColumn("range", floor(col(order_col) * num_ranges))
    range_keys = [*group_cols, "range"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        df.groupBy(*range_keys)
        .count()
        .select(
            *range_keys,
            (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
                "start"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    rank_in_range = row_number().over(
        Window.partitionBy(*range_keys).orderBy(order_col, tiebreak_col)
    )
    return df.join(offsets_df, range_keys).withColumn(
        "rank", col("start") + rank_in_range - 1
    )

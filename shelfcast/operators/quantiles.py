"""Approximate quantiles of large columns, with bounded rank error.

`percentile_approx` processes values one at a time. Here each task sorts values in bulk and
represents each short range by its last value, weighted by its size. Spark then merges these points.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from shelfcast.cluster import create_small_dataframe

# Values are compressed to this many points twice. Each pass adds at most 1 / POINTS of rank error.
POINTS = 10_000
# Approximate number of rows that a task buffers and sorts at a time.
SORTED_ROWS = 1_000_000
# Sketches from this many tasks are merged before the final per-column merge.
MERGED_TASKS = 32


def bin_edges(
    df: DataFrame, unpack: Callable, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute approximate quantile bin edges, with one row per `feature` and `edge_no`.

    `edge` approximates the edge_no / num_bins quantile, and `n_values` is the exact non-null count.
    `unpack` runs in the same task and converts batches of `df` into rows with `columns` as doubles.
    """
    points_df = df.mapInArrow(
        lambda batches: _sketch_batches(
            batch.select(list(columns)) for batch in unpack(batches)
        ),
        "place int, value double, weight bigint",
    )
    sharded_df = points_df.withColumn(
        "share", expr(f"spark_partition_id() div {MERGED_TASKS}")
    )
    merged_df = (
        _with_cumulative_weight(sharded_df, "place", "share")
        .groupBy("place", "share", expr(f"(rank - weight) * {POINTS} div total"))
        .agg(F.max("value").alias("value"), F.sum("weight").alias("weight"))
    )
    edge_exprs = [
        f"min(if(rank * {num_bins} >= total * {edge}, value, null))"
        for edge in range(1, num_bins)
    ]
    edges = _with_cumulative_weight(merged_df, "place").groupBy("place")
    edges = edges.agg(
        F.sum("weight").alias("n_values"), array(*map(expr, edge_exprs)).alias("edges")
    )
    return (
        create_small_dataframe(
            df.sparkSession, enumerate(columns), "place int, feature string"
        )
        .join(edges.hint("merge"), "place", "left")
        .selectExpr("*", f"explode(sequence(1, {num_bins - 1})) as edge_no")
        .selectExpr(
            "feature",
            "edge_no",
            "nvl(n_values, 0) as n_values",
            "edges[edge_no - 1] as edge",
        )
    )


def _with_cumulative_weight(points_df: DataFrame, *keys: str) -> DataFrame:
    """Add each point's cumulative weight as `rank` and its group's total weight as `total`."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight_sum = F.sum("weight")
    return points_df.withColumns(
        {
            "rank": weight_sum.over(running_window),
            "total": weight_sum.over(group_window),
        }
    )


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= SORTED_ROWS:
            yield from _compress_to_weighted_points(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield from _compress_to_weighted_points(buffer)


def _compress_to_weighted_points(
    batches: Sequence[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for column_idx, column in enumerate(pa.Table.from_batches(batches).columns):
        values = np.sort(column.drop_null().to_numpy())
        if len(values):
            points = np.unique(
                values[(np.arange(1, POINTS + 1) * len(values) - 1) // POINTS]
            )
            weights = np.diff(values.searchsorted(points, "right"), prepend=0)
            column_indices = np.full(len(points), column_idx, np.int32)
            yield pa.record_batch(
                {"place": column_indices, "value": points, "weight": weights}
            )

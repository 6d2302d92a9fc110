"""Connected components via iterative joins, with each iteration saved to the shared directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfcast.cluster import checkpoint, lookup_join, stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` with its component's minimum node as `label`, omitting the minimum itself.

    `pairs` is an edge list with two columns of node ids. In each iteration, a node takes its
    smallest neighbour as its parent. The edge to the parent is redirected to the grandparent
    (pointer jumping), and every other edge moves to the parents of its endpoints. Path lengths
    halve with each iteration until every component is a star graph.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "label"
    )
    edges = stage(pairs.select(*endpoints).filter("node != label"))
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("label").alias("parent")))
        joined = lookup_join(edges, parents, ["node"], "label")
        joined = lookup_join(
            joined, parents.toDF("label", "above"), ["label"], "node", "left"
        )
        is_parent_edge = col("label") == col("parent")
        if joined.filter(~is_parent_edge | col("above").isNotNull()).isEmpty():
            return parents.toDF("node", "label")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("above", "label")
        next_edges = joined.select(greatest(src, dst), least(src, dst)).toDF(
            "node", "label"
        )
        edges = stage(next_edges.filter("node != label").distinct())

"""Near-duplicate clustering: Order MinHash generates candidates, banded alignment verifies them.

1. Texts with identical words are deduplicated into one node.
2. Nodes with a matching sketch share a bucket. Each bucket's best-connected node is its pivot, and
   all buckets of a pivot form its candidate group.
3. Each group is partitioned into blocks of bounded size, with the pivot replicated to each. A task
   links similar texts within a block and returns at most one edge per node. This resolves all
   single-block groups, and connects a large set of near duplicates through its pivot at linear cost.
4. In multi-block groups, a node can have another edge only if most of its shingles occur in other
   clusters. Only such nodes are compared across blocks, and never within the largest cluster.

The clusters equal those from aligning all pairs in each bucket, without materializing the pairs.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfcast.cluster import broadcast_if_small, lookup_join, stage
from shelfcast.llm.batches import make_batch_udf, with_struct_fields
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import text_hash, drop_rejected
from shelfcast.llm.holdings import (
    SHINGLE_PARTITION_SCHEMA,
    count_shared_shingles,
    partition_shingles,
)
from shelfcast.llm.order_minhash import SKETCH_TYPE, OrderMinHash

BLOCK_TEXTS = 64
BLOCK_SHINGLES = 1 << 20


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `class_id` and `is_duplicate` for each row of `docs`.

    A class is a connected component of similar texts, identified by its minimum `doc_id`; all other
    members are duplicates. Full texts are compared, ignoring case and punctuation. Texts too short
    for a shingle match only on identical words, and texts without words only on identical content,
    with null treated as empty. Repeated rows share a class, as do texts with the same minimum id.
    A row with a null id has no class and is not a duplicate. Empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketch_udf = make_batch_udf(docs.sparkSession, method.sketch, SKETCH_TYPE)
    sketches = stage(
        with_struct_fields(texts.select("*", text_hash()), sketch_udf("text")).drop(
            "text"
        )
    )
    nodes = sketches.filter("doc_id is not null").groupBy("fingerprint")
    nodes = stage(
        nodes.agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            greatest(F.max("n_shingles"), lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias(
                "load"
            ),
            first("buckets").alias("buckets"),
        )
    )
    labelled = _with_label(
        nodes, _cluster_candidates(_build_candidate_groups(nodes), texts, method)
    )
    duplicate_labels = stage(
        labelled.filter("copies > 1 or label != node").select("fingerprint", "label")
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
    return lookup_join(
        sketches, duplicate_labels, ["fingerprint"], "doc_id", "left"
    ).select(
        "doc_id",
        "text_hash",
        class_id.alias("class_id"),
        (~class_id.eqNullSafe(col("doc_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row with the minimum `doc_id` per class, plus all rows with a null id."""
    classes = stage(near_duplicate_classes(docs, method))
    deduped = drop_rejected(docs, classes.filter("is_duplicate"))
    rows_per_class = classes.filter("class_id = doc_id").groupBy("doc_id").count()
    duplicate_ids = stage(rows_per_class.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return deduped
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_rows = deduped.join(duplicate_ids, "doc_id", "semi").select(
        struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(to_json("row"))
    )
    first_rows = (
        duplicate_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
    return (
        deduped.join(duplicate_ids, "doc_id", "anti")
        .unionByName(first_rows)
        .to(docs.schema.toNullable())
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return `pivot`, `node`, `load` and the group's number of `blocks` for each group member."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_sizes = stage(entries.groupBy("bucket").count().filter("count > 1"))
    candidates = lookup_join(entries, bucket_sizes, ["bucket"], "node").groupBy("node")
    candidates = candidates.agg(
        F.max("load").alias("load"),
        F.sum("count").alias("contacts"),
        collect_list("bucket").alias("buckets"),
    )
    entries = (
        stage(candidates)
        .select("*", explode("buckets").alias("bucket"))
        .drop("buckets")
    )
    pivot = F.max(struct("contacts", "node"))["node"].alias("pivot")
    members = lookup_join(
        entries, stage(entries.groupBy("bucket").agg(pivot)), ["bucket"], "node"
    )
    members = stage(members.select("pivot", "node", "load").distinct())
    block_counts = stage(
        members.groupBy("pivot").agg(_block_count(F.sum("load")).alias("blocks"))
    )
    return lookup_join(members, block_counts, ["pivot"], "node")


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return `node` and `label` for each node whose cluster contains a smaller node id."""
    candidate_ids = broadcast_if_small(stage(members.select("node").distinct()))
    texts = stage(
        texts.toDF("node", "text").join(candidate_ids, "node", "semi").distinct()
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    node_block = array(_node_block_id(col("blocks")))
    tiles = when(col("node") == col("pivot"), all_blocks).otherwise(node_block)
    assignments = members.select(
        "pivot", "node", col("node").alias("label"), tiles.alias("tiles")
    )
    labels = connected_components(_compare_within_tiles(assignments, texts, method))

    multi_block = members.filter("blocks > 1 and node != pivot")
    if multi_block.isEmpty():
        return labels
    multi_block = stage(_with_label(multi_block, labels))
    unresolved = stage(
        multi_block.join(
            _filter_by_shingle_overlap(multi_block, texts, method), "node", "semi"
        )
    )
    edges = stage(
        _compare_within_tiles(_assign_cross_block_tiles(unresolved), texts, method)
    )
    return labels if edges.isEmpty() else connected_components(labels.union(edges))


def _compare_within_tiles(
    assignments: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Replicate each node's text to its `tiles` and return the edges found within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return method.links(tile)

    rows = assignments.join(texts, "node").select(
        "pivot", explode("tiles"), "label", "text"
    )
    return rows.groupBy("pivot", "col").applyInArrow(find_edges, "a bigint, b bigint")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep nodes whose cluster shares enough shingles with other clusters to allow a match."""
    shingles_udf = make_batch_udf(
        texts.sparkSession, method.labelled_shingles, "array<bigint>"
    )
    rows = members.select("node", "label").distinct().join(texts, "node")
    rows = stage(rows.select("node", "label", shingles_udf("text").alias("shingles")))
    sizes = rows.select("node", "label", size("shingles").alias("size"))
    sizes = lookup_join(
        sizes, stage(_count_shared_shingles_by_label(rows)), ["label"], "node"
    )
    return sizes.filter(col("shared") + 1e-6 >= method.similarity * col("size"))


def _count_shared_shingles_by_label(rows: DataFrame) -> DataFrame:
    """Count the distinct `shingles` per `label` that are `shared` with another cluster.

    Near duplicates repeat most of their shingles, so these are first deduplicated within blocks of
    bounded size, then repartitioned by shingle into partitions of about that size. Shingles are
    never exploded into individual rows.
    """
    cluster_loads = stage(
        rows.groupBy("label").agg(F.sum(size("shingles") + 1).alias("load"))
    )
    n_partitions = cluster_loads.agg(_block_count(F.sum("load"))).first()[0] or 1
    blocked = lookup_join(rows, cluster_loads, ["label"], "node").withColumn(
        "blocks", _block_count(col("load"))
    )
    blocked = blocked.withColumn("block", _node_block_id(col("blocks"))).repartition(
        "label", "block"
    )
    shingle_sets = blocked.groupBy("label", "block").agg(
        every(col("blocks") == 1).alias("whole"),
        array_distinct(flatten(collect_list("shingles"))).alias("shingles"),
    )
    partitioned = shingle_sets.mapInArrow(
        partial(partition_shingles, parts=n_partitions), SHINGLE_PARTITION_SCHEMA
    )
    counts = partitioned.groupBy("part").applyInArrow(
        count_shared_shingles, "label bigint, n bigint"
    )
    return counts.groupBy("label").agg(F.sum("n").alias("shared"))


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign `tiles` so each node is compared with all nodes of the other clusters in its group."""
    cluster_loads = members.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "label"))
    layouts = cluster_loads.groupBy("pivot").agg(
        largest["label"].alias("leading"),
        _block_count(largest["load"]).alias("inner"),
        _block_count(F.sum("load") - largest["load"]).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    in_largest = col("label") == col("leading")
    block = when(in_largest, outer + _node_block_id(inner)).otherwise(
        _node_block_id(outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: greatest(block, other) * outer + least(block, other),
    )
    members = lookup_join(members, stage(layouts.filter(outer > 0)), ["pivot"], "node")
    return members.select(
        "pivot", "node", "label", when(outer > 0, tiles).alias("tiles")
    )


def _with_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(labels), "node", "left")
    return joined.withColumn("label", coalesce("label", "node"))


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _node_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)

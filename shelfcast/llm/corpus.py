"""Helpers for reading corpus tables, sampling labelled texts and dropping rejected documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from shelfcast.cluster import broadcast_if_small, stage


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def text_hash() -> Column:
    """Hash `text` into a secondary join key for rows with a duplicate or null `doc_id`."""
    return xxhash64("text").alias("text_hash")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` documents labelled 0 or 1 in `label_col`.

    Documents are sampled by a hash of their id, so the sample does not depend on partitioning.
    Texts are deduplicated, and conflicting labels resolve to the maximum.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(label_col).cast("int").alias("label"))
    sampled_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return sample.groupBy("text").agg(F.max("label").alias("label"))


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id` (null-safe) and `text_hash`."""
    keys = stage(rejected.select("doc_id", "text_hash"))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_hash() == keys["text_hash"]
    )
    return docs.join(broadcast_if_small(keys), join_condition, "anti")

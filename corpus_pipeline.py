"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns. See each operator for how it handles nulls,
duplicate rows and empty tables. Documents with no words are dropped in the first stage.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfcast.cluster import build_session, stage
from shelfcast.llm.bpe import WordTokenizer
from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pii import PiiModel, redact_pii
from shelfcast.llm.quality import QualityClassifier, drop_low_quality
from shelfcast.llm.queries import tokenize_with_digests


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, using `source` as host and `lang` as path."""
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, col("source"), col("lang"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = redact_pii(docs, PiiModel.from_examples())
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with token IDs, plus digests of the IDs and decoded text."""
    return tokenize_with_digests(docs, WordTokenizer())


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("personal_data", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)

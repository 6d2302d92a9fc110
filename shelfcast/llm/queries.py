"""Queries that run each operator on a directory of corpus tables with default settings.

The directory contains these Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url) and
`embeddings` (vec_id, embedding). Each query reads only the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shelfcast.llm.bpe import WordTokenizer, encode_and_decode
from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import contamination_report, find_leaks
from shelfcast.llm.licenses import scan_licenses, sorted_set
from shelfcast.llm.near_duplicates import near_duplicate_classes
from shelfcast.llm.pii import PiiModel, find_pii
from shelfcast.llm.quality import QualityClassifier, score_quality
from shelfcast.llm.search import quantize, top_k
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity
from shelfcast.llm.urls import ALLOW, BLOCK, UrlModel, classify_urls, weak_labels

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def mixture_shards(
    spark: SparkSession, input_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards that are balanced by row count and stratified by source.

    `size` is the text length in bytes plus 1 for a separator, and `text_crc32` is a checksum for
    readers to verify. Null text is treated as empty. `law` is always "rows" because shards are
    balanced by row count rather than assigned by key. For the same reason `grown_shard`, the shard
    a row would move to if one were added, is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharding_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(docs, num_shards)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        sharding_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each URL using `URL_RULES`, falling back to a model trained on weak labels."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    model = UrlModel.fit(weak_labels(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return tokenize_with_digests(docs, WordTokenizer(tokenizer)).drop("token_ids")


def tokenize_with_digests(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and SHA-256 digests of the ids and decoded text."""
    decoded_df = encode_and_decode(docs, tokenizer)
    digest_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return decoded_df.withColumns(digest_columns).drop("decoded")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity. The 20% flagged as `held_out` are excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.fit(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the spans flagged `certain`."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("pii", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_pii(docs, PiiModel.from_examples()).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path."""
    docs = read_table(spark, input_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_table(spark, input_dir, "labels"))
    return score_quality(docs, classifier, col("source"), col("lang")).drop("text_hash")


def nearest_vectors(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` neighbors by inner product for each `vec_id` divisible by 20.

    Embeddings are quantized in steps of 1/64.
    """
    vectors = read_table(spark, input_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(col("embedding"), 64).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k)


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Set `class_id` to the smallest id in each document's cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, input_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_table(spark, input_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, input_dir, "benchmark"))
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with its licenses. The base columns cover only `LICENSE_PHRASES`."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sorted_set(col("phrases.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )

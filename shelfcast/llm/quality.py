"""Document quality scoring with hierarchical empirical Bayes.

A classifier on text features gives each document's evidence, a log likelihood ratio. Its prior is
the rate of good documents under its path, shrunk toward the host rate, which is in turn shrunk
toward the corpus rate. Shrinkage strength is estimated from the variance across hosts and paths.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    xxhash64,
)

from shelfcast.cluster import lookup_join, stage
from shelfcast.llm.batches import make_batch_udf, flatten_lists, list_array
from shelfcast.llm.corpus import labelled_texts, text_hash, drop_rejected
from shelfcast.llm.trees import BoostedTrees
from shelfcast.llm.words import Words, count_distinct_pairs, utf8_content

# Character classes whose ratios in a text are used as features: uppercase letters, digits, newlines,
# other whitespace, ordinary punctuation, exclamation marks and other symbols.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b" \t\r",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
# Cap on the prior weight, in documents, even when sites are nearly identical.
MAX_PRIOR_WEIGHT = 10_000.0
# Site priors are clipped this far from 0 and 1, so that strong evidence can override them.
PRIOR_MARGIN = 0.01


@dataclass(frozen=True)
class QualityClassifier:
    """Boosted trees trained on the output of `extract_text_features`."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> "QualityClassifier":
        """Train on at most `max_rows` documents using the `quality` column of `labels`; 1 is good.

        Null labels are ignored. With no labels, no text containing words gets negative evidence.
        """
        features_udf = make_batch_udf(
            docs.sparkSession, _extract_feature_lists, "array<double>"
        )
        sample = labelled_texts(docs, labels, "quality", max_rows)
        rows = sample.select(
            text_hash(), "label", features_udf("text").alias("signals")
        ).toArrow()
        rows = rows.sort_by("text_hash")
        n_features = extract_text_features(pa.array([""])).shape[1]
        features = flatten_lists(rows["signals"])[0].reshape(-1, n_features)
        return cls(BoostedTrees.fit(features, rows["label"].to_numpy()))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `apply_site_priors` columns for each row of `docs`.

    `host` and `path` identify a document's source; null is an ordinary grouping key. Features cover
    the full text. Null, empty and wordless texts have null evidence, score 0 and are not kept.
    Duplicate rows each count toward their site and score the same. Empty input gives an empty result.
    """
    evidence_udf = make_batch_udf(
        docs.sparkSession, partial(_log_likelihood_ratios, classifier.trees), "double"
    )
    rows = docs.select(
        "doc_id",
        text_hash(),
        xxhash64(host).alias("host"),
        xxhash64(host, host.isNull(), path).alias("path"),
        evidence_udf("text").alias("evidence"),
    )
    return apply_site_priors(stage(rows), classifier.trees.prior_margin).drop(
        "host", "path"
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `keep`."""
    return drop_rejected(
        docs, score_quality(docs, classifier, host, path).filter(~col("keep"))
    )


def apply_site_priors(rows: DataFrame, prior_margin: float) -> DataFrame:
    """Add `host_rate`, `path_rate`, `score` and `keep` to `doc_id`, `host`, `path` and `evidence`.

    Each path must belong to one host. The rates are leave-one-out posterior means, so no document's
    evidence counts twice. `score` is the probability of being good, and `keep` is `score >= 0.5`.
    """
    prob = _sigmoid(col("evidence") + prior_margin)
    agg_exprs = count(prob).alias("n"), coalesce(F.sum(prob), lit(0.0)).alias("good")
    path_stats = stage(rows.groupBy("host", "path").agg(*agg_exprs))
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    global_rate = lit(
        host_stats.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    )
    host_weight = _estimate_prior_weight(host_stats, global_rate)

    host_stats = host_stats.withColumnsRenamed({"n": "host_n", "good": "host_good"})
    path_stats = stage(lookup_join(path_stats, host_stats, ["host"], "path"))
    n, good, host_n, host_good = map(col, ("n", "good", "host_n", "host_good"))
    sibling_rate = _smoothed_rate(
        host_good - good, host_n - n, global_rate, host_weight
    )
    path_weight = _estimate_prior_weight(path_stats.filter(host_n > n), sibling_rate)

    doc_good = coalesce(prob, lit(0.0))
    doc_n = prob.isNotNull().cast("int")
    host_rate = _smoothed_rate(
        host_good - doc_good, host_n - doc_n, global_rate, host_weight
    )
    path_rate = _smoothed_rate(good - doc_good, n - doc_n, host_rate, path_weight)
    prior = least(greatest(path_rate, lit(PRIOR_MARGIN)), lit(1 - PRIOR_MARGIN))
    score = coalesce(_sigmoid(col("evidence") + log(prior / (1 - prior))), lit(0.0))
    return lookup_join(rows, path_stats.drop("host"), ["path"], "doc_id").select(
        *rows.columns,
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        score.alias("score"),
        (score >= 0.5).alias("keep"),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: word count, word length and repetition stats, and character ratios."""
    words, n_texts = Words.of(texts), len(texts)
    bigrams, bigram_counts = words.shingles(2)
    word_rows, _, word_freqs = count_distinct_pairs(words.owners, words.hashes >> 32)
    bigram_rows, _, bigram_freqs = count_distinct_pairs(
        np.repeat(np.arange(n_texts), bigram_counts), bigrams >> 32
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_rows, word_freqs - 1)
    is_adjacent_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        words.positions > 0
    )
    word_stats = [
        np.bincount(words.owners, words.byte_lengths, n_texts),
        np.bincount(words.owners, words.byte_lengths <= 3, n_texts),
        np.bincount(words.owners[is_adjacent_repeat], minlength=n_texts),
        np.bincount(word_rows, word_freqs - 1, n_texts),
        np.bincount(bigram_rows, bigram_freqs - 1, n_texts),
        max_repeats,
    ]
    word_ratios = np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([words.counts, word_ratios, _character_class_ratios(texts)])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    content, offsets = utf8_content(texts.cast(pa.string()).fill_null(""))
    byte_lengths = np.diff(offsets)
    n_classes = len(CHARACTER_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, byte_lengths)
    bin_indices += np.frombuffer(content.translate(BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, 1:] / np.maximum(byte_lengths, 1)[:, None]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def _log_likelihood_ratios(trees: BoostedTrees, texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return pa.array(
        trees.margins(features) - trees.prior_margin, mask=features[:, 0] == 0
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _smoothed_rate(
    good: Column, n: Column, parent_rate: Column, weight: float
) -> Column:
    return (good + weight * parent_rate) / (n + weight)


def _estimate_prior_weight(groups: DataFrame, parent_rate: Column) -> float:
    """Estimate the strength of the groups' beta prior, in documents, by the method of moments.

    With intraclass correlation r, the number of good documents out of n has 1 + (n - 1) r times the
    binomial variance, and the prior weight is 1 / r - 1. Groups count equally, regardless of size.
    """
    n = col("n")
    squared_error = (col("good") - n * parent_rate) ** 2 / (n * n)
    bernoulli_var = parent_rate * (1 - parent_rate)
    estimate = try_divide(
        F.sum(squared_error - bernoulli_var / n), F.sum(bernoulli_var * (n - 1) / n)
    )
    correlation = groups.filter(n > 1).agg(estimate).first()[0] or 0.0
    return 1 / min(max(correlation, 1 / (MAX_PRIOR_WEIGHT + 1)), 0.5) - 1

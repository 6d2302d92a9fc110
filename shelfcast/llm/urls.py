"""URL filtering by host and path rules, falling back to gradient-boosted trees on lexical features.

Parsing, feature extraction, training and scoring all run in the JVM. Classification needs no
shuffle as long as the suffix statistics are small enough to broadcast.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from shelfcast.cluster import lookup_join, stage

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
SUFFIX_KINDS = ("top_domain", "domain", "section", "extension")
# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
SUFFIX_PRIOR_WEIGHT = 20
TRAINING_ROWS_PER_TASK = 25_000


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    host = _extract_or_empty(url, "://([^/?#]*)")
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching rule as a struct of `rule` and `verdict`, or null if none match.

    `rules` maps a host and path prefix such as `example.net/en/` to a verdict. A rule matches its
    host and all subdomains when the path starts with its prefix. Ties go to the rule listed first.
    """
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(when(is_match, rule_struct))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def weak_labels(
    pages: DataFrame, rules: Mapping[str, str], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return `url` and a weak `blocked` label, for use when manual labels are unavailable.

    The label comes from the matching rule, falling back to abuse keywords in the host.
    """
    url = col("url")
    verdict = longest_matching_rule(url_host(url), url_path(url), rules)["verdict"]
    has_abuse_word = arrays_overlap(
        split(url_host(url), "[^a-z]+"), lit(list(abuse_words))
    )
    return pages.select(
        url, coalesce(verdict == BLOCK, has_abuse_word).alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its suffix statistics. `trees` is None unless training saw both classes."""

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 50_000,
        rounds: int = 12,
        depth: int = 4,
    ) -> "UrlModel":
        """Train on `url` and `blocked`. The block rate and suffix statistics cover all URLs.

        The trees are trained on at most `max_rows` distinct URLs, sampled by hash. Rows with a null
        URL or label are dropped, and a URL with conflicting labels is treated as blocked.
        """
        urls = labelled_df.select("url", col("blocked").cast("int")).dropna()
        urls = stage(urls.groupBy("url").agg(F.max("blocked").alias("label")))
        block_rate = urls.agg(coalesce(avg("label"), lit(0.0))).first()[0]
        suffixes = _parse_urls(urls).unpivot(
            "label", list(SUFFIX_KINDS), "kind", "suffix"
        )
        count_aggs = count("*").alias("seen"), F.sum("label").alias("blocked")
        suffixes = stage(suffixes.groupBy("kind", "suffix").agg(*count_aggs))
        sample_df = stage(
            _parse_urls(urls.orderBy(xxhash64("url"), "url").limit(max_rows))
        )
        num_rows, num_blocked = sample_df.agg(*count_aggs).first()
        if not num_blocked or num_blocked == num_rows:
            return cls(block_rate, suffixes, None)
        train_df = _with_features(
            sample_df, suffixes, block_rate, own_label=col("label")
        )
        train_df = train_df.select("features", "label").repartition(
            1 + num_rows // TRAINING_ROWS_PER_TASK
        )
        estimator = GBTClassifier(
            maxIter=rounds, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
        )
        return cls(block_rate, suffixes, estimator.fit(train_df))

    def with_score(self, parsed_df: DataFrame) -> DataFrame:
        """Add a `block_score` in [0, 1] to parsed URLs."""
        if self.trees is None:
            return parsed_df.withColumn("block_score", lit(self.block_rate))
        scored_df = self.trees.transform(
            _with_features(parsed_df, self.suffixes, self.block_rate)
        )
        return scored_df.withColumn("block_score", vector_to_array("probability")[1])


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict` and the model's `block_score`.

    A matching rule determines the verdict; otherwise the URL is blocked if its score is at least
    `threshold`. Every row, including duplicates, is classified independently on its full URL. A null
    URL is treated as empty and has an empty host and path, as does a URL without `://`. Empty input
    produces an empty result.
    """
    urls = pages.select(struct("*").alias("row"), coalesce("url", lit("")).alias("url"))
    matched_rule = longest_matching_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": matched_rule["rule"],
        "verdict": coalesce(matched_rule["verdict"], model_verdict),
        "block_score": col("block_score"),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    output_columns = (
        column.alias(name)
        for name, column in (passthrough_columns | new_columns).items()
    )
    return model.with_score(_parse_urls(urls)).select(*output_columns)


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of `text` in bits; 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add the components of `url` as columns. Suffixes are hashed to bound their statistics' size."""
    url = col("url")
    host = col("host")
    path = col("path")
    components = {
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_or_empty(url, r"^[^?#]*\?([^#]*)"),
    }
    top_domain = substring_index(host, ".", -1)
    suffix_hashes = {
        "top_domain": xxhash64(top_domain),
        "domain": xxhash64(substring_index(host, ".", -2)),
        "section": xxhash64(top_domain, _extract_or_empty(path, "^/([^/]*)/")),
        "extension": xxhash64(_extract_or_empty(path, r"\.([^./]*+)$")),
    }
    return urls.withColumns(components).withColumns(suffix_hashes)


def _lexical_features() -> list[Column]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    lengths = [length(part) for part in (url, host, path, query)]
    depths = [count_matches(host, "[^.]+"), count_matches(path, "[^/]+")]
    pattern_counts = [
        count_matches(host, "-"),
        count_matches(url, "[%@_~]"),
        count_matches(query, "[^&]+"),
    ]
    return [
        *lengths,
        *depths,
        *pattern_counts,
        digit_ratio(url),
        digit_ratio(host),
        *map(entropy, (url, host)),
    ]


def _with_features(
    parsed_df: DataFrame,
    suffixes: DataFrame,
    block_rate: float,
    own_label: Column | None = None,
) -> DataFrame:
    """Add the `features` vector. In training, pass `own_label` for leave-one-out suffix block rates."""
    features = _lexical_features()
    for kind in SUFFIX_KINDS:
        stats_df = suffixes.filter(col("kind") == kind)
        stats_df = stats_df.select(
            col("suffix").alias(kind), struct("seen", "blocked").alias("n")
        )
        stats_df = stats_df.withColumnRenamed("n", f"n_{kind}")
        parsed_df = lookup_join(parsed_df, stats_df, [kind], "url", "left")
        num_seen, num_blocked = (
            coalesce(f"n_{kind}.{name}", lit(0)) for name in ("seen", "blocked")
        )
        if own_label is not None:
            num_seen = num_seen - 1
            num_blocked = num_blocked - own_label
        smoothed_rate = (num_blocked + SUFFIX_PRIOR_WEIGHT * block_rate) / (
            num_seen + SUFFIX_PRIOR_WEIGHT
        )
        # Round to prevent target leakage: the small leave-one-out difference would reveal the label.
        features += [F.round(smoothed_rate, 1), F.round(log1p(num_seen))]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return parsed_df.withColumn("features", vector)

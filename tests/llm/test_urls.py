import random

import pytest
from pyspark.sql.functions import col, concat, lit

from shelfcast.llm.queries import URL_RULES, url_verdicts
from shelfcast.llm.urls import UrlModel, entropy, classify_urls
from tests.llm.texts import assert_rows_preserved, make_df, words
from tests.support import get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"
# All URLs in this file are synthetic test data.
URL_PARSE_CASES = {
    None: ("", "", None),
    "example.net/en/": ("", "", None),
    "http://example.net": ("example.net", "", None),
    "HTTP://WWW.Example.NET/en/A?x=/de/": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://internet/": ("internet", "/", None),
    "http://net/#/en/": ("net", "/", "net/"),
    "x://Ä.example.com/de/a\nb": ("Ä.example.com", "/de/a\nb", "example.com/de/"),
    "http://a.org?u=http://b.org/fr/": ("a.org", "", None),
    "http://a.org:80/fr/": ("a.org:80", "/fr/", None),
    "://a.org/fr/": ("a.org", "/fr/", "org/fr/"),
}


def generate_urls(num_pairs, seed):
    rng = random.Random(seed)
    for _ in range(num_pairs):
        name, page = words(2, rng.random())
        yield f"https://{name}.example/{page}/{rng.randrange(99)}.html", False
        yield rng.choice(
            [
                f"http://{name}-{rng.getrandbits(40):x}.example/{page}",
                f"https://{name}.example/{page}?a=1&b={rng.getrandbits(60)}&c=3&d=4",
                f"https://{name}.example/{page}/{rng.randrange(99)}.exec",
            ]
        ), True


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        make_df(
            spark,
            [*generate_urls(300, 1), (None, True), ("a", None)],
            LABELLED_URL_SCHEMA,
        )
    )


def test_parses_urls_and_applies_rules(spark, model):
    rows = classify_urls(
        make_df(spark, zip(URL_PARSE_CASES), "url string"), URL_RULES, model
    ).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == URL_PARSE_CASES
    for row in rows:
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_score >= 0.5 else "allow"
        )


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, generate_urls(200, 2), LABELLED_URL_SCHEMA), {}, model
    )
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "hashpartitioning" not in get_physical_plan(classified_df)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 392


def test_suffix_statistics_include_urls_outside_training_sample(spark):
    rows = [(f"http://site{i % 100}.example/{i}", i % 4 == 0) for i in range(300)]
    model = UrlModel.fit(
        make_df(spark, rows, LABELLED_URL_SCHEMA), max_rows=21, rounds=1
    )
    domain_stats = (
        model.suffixes.filter("kind = 'domain'").select("seen", "blocked").collect()
    )
    assert (
        sorted(domain_stats) == [(3, 0)] * 75 + [(3, 3)] * 25
        and model.block_rate == 0.25
    )


def test_sort_merge_join_fallback_matches_broadcast_scores(spark, model, monkeypatch):
    urls_df = make_df(spark, generate_urls(20, 3), LABELLED_URL_SCHEMA)
    expected = sorted(
        classify_urls(urls_df, {}, model).select("url", "block_score").collect()
    )
    monkeypatch.setattr("shelfcast.cluster.BROADCAST_ROWS", 250)
    classified_df = classify_urls(urls_df, {}, model).select("url", "block_score")
    assert (
        "SortMergeJoin" in get_physical_plan(classified_df)
        and sorted(classified_df.collect()) == expected
    )


def test_entropy(spark):
    df = make_df(spark, zip(["", "aaaa", "abab", "ab\n😀"]), "text string")
    assert [row[0] for row in df.select(entropy(col("text"))).collect()] == [0, 0, 1, 2]


def test_handles_edge_case_rows_and_missing_labels(spark, odd_docs, model):
    urls_df = odd_docs.withColumn("url", concat(lit("http://"), "text"))
    assert_rows_preserved(
        classify_urls(urls_df, URL_RULES, model), urls_df, "host", "rule"
    )
    assert (
        classify_urls(urls_df, URL_RULES, model).filter("verdict is null").count() == 0
    )
    untrained_model = UrlModel.fit(make_df(spark, [], LABELLED_URL_SCHEMA))
    assert {
        row.verdict for row in classify_urls(urls_df, {}, untrained_model).collect()
    } == {"allow"}
    assert classify_urls(urls_df.limit(0), URL_RULES, model).count() == 0


def test_url_verdicts_query_blocks_abusive_hosts_without_matching_rule(
    spark, corpus_dir
):
    rows = url_verdicts(spark, corpus_dir).filter("rule is null").collect()
    assert (
        sum(("-" in row.host) == (row.verdict == "block") for row in rows)
        >= 0.95 * len(rows)
        > 0
    )

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.corpus import read_table
from shelfcast.llm.quality import (
    QualityClassifier,
    apply_site_priors,
    drop_low_quality,
    score_quality,
)
from tests.llm.texts import assert_rows_preserved, make_df

EVIDENCE_SCHEMA = "doc_id bigint, host string, path string, evidence double"


def make_site_rows(host, path, num_good, num_bad):
    return [(0, host, path, 9.0)] * num_good + [(0, host, path, -9.0)] * num_bad


def test_site_priors_resolve_borderline_docs_and_shrink_for_sparse_sites(spark):
    rows = [
        *make_site_rows("fine", "fine/a", 95, 5),
        *make_site_rows("fine", "fine/b", 92, 8),
        *make_site_rows("fine", "fine/forum", 20, 60),
        *make_site_rows("junk", "junk/a", 5, 95),
        *make_site_rows("junk", "junk/b", 10, 90),
        *make_site_rows("new", "new/a", 0, 1),
        (1, "fine", "fine/a", 0.0),
        (2, "fine", "fine/forum", 0.0),
        (3, "fine", "fine/unseen", 0.0),
        (4, "junk", "junk/unseen", 0.0),
        (5, "new", "new/a", 0.0),
        (6, "junk", "junk/a", 8.0),
        (7, "unseen", "unseen/a", 5.0),
    ]
    rows_by_id = {
        r.doc_id: r
        for r in apply_site_priors(make_df(spark, rows, EVIDENCE_SCHEMA), 0.0).collect()
    }
    assert [rows_by_id[doc_id].keep for doc_id in (1, 2, 3, 4, 6)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert rows_by_id[3].path_rate == pytest.approx(rows_by_id[3].host_rate)
    global_rate = rows_by_id[7].path_rate
    assert global_rate == pytest.approx(227.5 / 490, abs=0.001)
    assert rows_by_id[4].score < rows_by_id[5].score < global_rate


def test_site_priors_shrink_to_global_rate_when_differences_are_noise(spark):
    rows = [
        row
        for n in range(20)
        for row in make_site_rows(f"h{n}", f"h{n}/", 7 + n % 3, 3 - n % 3)
    ]
    rates = [
        row.path_rate
        for row in apply_site_priors(
            make_df(spark, rows, EVIDENCE_SCHEMA), 0.0
        ).collect()
    ]
    assert max(rates) - min(rates) < 0.001


def test_held_out_accuracy(spark, corpus_dir):
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(docs_df, labels_df.filter("doc_id % 3 > 0"))
    scored_df = score_quality(docs_df, classifier, col("source"), col("lang"))
    rows = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(row.keep == row.quality for row in rows) >= 0.96 * len(rows) > 0


def test_handles_edge_case_rows_and_missing_labels(spark, odd_docs):
    labels_df = make_df(spark, [(None, 0), (4, None)], "doc_id bigint, quality int")
    untrained_model = QualityClassifier.fit(odd_docs, labels_df)
    site_cols = (col("source"), col("lang"))
    filtered_df = drop_low_quality(odd_docs, untrained_model, *site_cols)
    assert filtered_df.columns == odd_docs.columns
    assert_rows_preserved(filtered_df, odd_docs.filter("doc_id > 3 or doc_id is null"))
    assert score_quality(odd_docs.limit(0), untrained_model, *site_cols).collect() == []

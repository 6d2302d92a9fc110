import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfcast.llm.corpus import read_table
from shelfcast.llm.queries import toxicity_scores
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    collect_by_doc_id,
    make_df,
    make_docs_df,
    generate_text,
)

# Synthetic placeholders for insults and group identity terms.
INSULTS = ["zork", "yerg", "xump"]
GROUPS = ["quil", "jorn", "clav"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on texts labelled toxic only if they contain both an insult and a group term."""
    rng = random.Random(0)
    pairs = [
        rng.sample(INSULTS + GROUPS, rng.choice([0, 0, 1, 2, 2])) for _ in range(1500)
    ]
    texts = [" ".join([generate_text(15, i), *pair]) for i, pair in enumerate(pairs)]
    labels = [
        int(len(pair) == 2 and (pair[0] in GROUPS) != (pair[1] in GROUPS))
        for pair in pairs
    ]
    return ToxicityModel.fit(
        make_docs_df(spark, texts), make_df(spark, enumerate(labels), LABEL_SCHEMA)
    )


def test_learns_nonlinear_term_interaction(model):
    pairs = [(a, b) for a in INSULTS + GROUPS for b in INSULTS + GROUPS]
    scores = model.scores(
        pa.array(f"{a} {generate_text(30, a + b)} {b}" for a, b in pairs)
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [
        (a in GROUPS) != (b in GROUPS) for a, b in pairs
    ]


def test_learns_interaction_for_group_term_with_no_marginal_effect(spark):
    # Synthetic cases where each group term is equally frequent in clean and toxic texts.
    cases = [("zork quil", 1), ("zork jorn", 0), ("yerg quil", 0), ("yerg jorn", 1)]
    texts = [f"{generate_text(15, i // 4)} {cases[i % 4][0]}" for i in range(800)]
    labels_df = make_df(spark, [(i, cases[i % 4][1]) for i in range(800)], LABEL_SCHEMA)
    model = ToxicityModel.fit(make_docs_df(spark, texts), labels_df)
    scores = model.scores(
        pa.array(f"{generate_text(30, pair)} {pair}" for pair, _ in cases)
    ).to_pylist()
    assert scores == pytest.approx([label for _, label in cases], abs=0.1)


def test_score_uses_terms_at_both_ends_of_long_text(model):
    clean_score, toxic_score = model.scores(
        pa.array([LONG_TEXT, f"ZORK! {LONG_TEXT} quil"])
    ).to_pylist()
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_rows_and_missing_labels(spark, odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    assert_rows_preserved(scored_df, odd_docs, "toxicity")
    scores = collect_by_doc_id(scored_df, "toxicity")
    assert scores[1] == scores[2] and all(0 <= score < 0.5 for score in scores.values())
    untrained_model = ToxicityModel.fit(
        odd_docs, make_df(spark, [(None, 1), (4, None), (99, 1)], LABEL_SCHEMA)
    )
    assert untrained_model.scores(pa.array(["a", None])).to_pylist() == pytest.approx(
        [0.1, 0.1]
    )
    assert score_toxicity(odd_docs.limit(0), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    labels_df = read_table(spark, corpus_dir, "labels")
    result_df = toxicity_scores(spark, corpus_dir)
    rows = result_df.join(labels_df, "doc_id").filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.92 * len(rows)

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_labels_df = labels_df.join(result_df, "doc_id").select(
        "doc_id", flipped_label.alias("toxic")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(result_df, "score")

import pyarrow as pa

import corpus_pipeline
from shelfcast.llm.bpe import WordTokenizer
from tests.llm.texts import (
    EDGE_CASE_SCHEMA,
    apply_random_edits,
    make_df,
    generate_text,
    words,
)


def write_tables(spark, data_dir, docs_df, labels, items):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, odd_docs, tmp_path):
    benchmark_text = generate_text(30, "item")
    clean_docs = {
        doc_id: generate_text(doc_id - 80, doc_id) for doc_id in range(100, 160)
    }
    spam_docs = {doc_id: "$$$ ".join(words(50, doc_id)) for doc_id in range(200, 220)}
    # The email address is synthetic test data.
    injected_docs = {
        300: clean_docs[150].title(),
        301: " ".join(apply_random_edits(clean_docs[159].split(), 1, 0)),
        302: f"{generate_text(40, 302)} {benchmark_text}",
        303: f"{generate_text(60, 303)} anna@example.com",
    }
    docs_df = odd_docs.unionByName(
        make_df(spark, (clean_docs | spam_docs | injected_docs).items()), True
    )
    labels = [
        (doc_id, int(doc_id not in spam_docs))
        for doc_id in [*clean_docs, *spam_docs][::2] + [4, 5, 8, 300, 303]
    ]
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df, labels, [(1, benchmark_text)])
    )

    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 4, 5, 6, 8, *clean_docs, 303]
    expected = clean_docs | {303: f"{generate_text(60, 303)} [EMAIL]"}
    token_ids = WordTokenizer().encode(pa.array(expected.values())).to_pylist()
    assert {r.doc_id: r.token_ids for r in rows if r.doc_id in expected} == dict(
        zip(expected, token_ids)
    )
    assert result_df.columns[:-3] == docs_df.drop("text").columns


def test_empty_input_returns_empty_result(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, make_df(spark, [], EDGE_CASE_SCHEMA), [], []
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import decontamination
from shelfcast.llm.alignment import common_subsequence_length
from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import (
    BenchmarkItem,
    LeakSettings,
    drop_contaminated,
    find_leaks,
)
from shelfcast.llm.queries import benchmark_leaks
from shelfcast.llm.words import Words
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    collect_by_doc_id,
    apply_random_edits,
    make_df,
    make_docs_df,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=20)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_full_dp_table(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        previous, row = row, [0]
        for j, b in enumerate(second):
            row.append(max(previous[j] + (a == b), previous[j + 1], row[j]))
    assert common_subsequence_length(first, second) == row[-1]


def test_retrieval_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [words(rng.randrange(12, 90), f"item {i}") for i in range(30)]
    texts = [generate_text(150, i) for i in range(150)]
    for i in range(120):
        item = items[i % 30]
        edited_item = " ".join(apply_random_edits(item, len(item) * (i // 30) // 11, i))
        texts[i] = (
            f"{generate_text(rng.randrange(70), -i - 1)} {edited_item.upper()}. {generate_text(9, i)}"
        )
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        make_docs_df(spark, texts), benchmark_df, LeakSettings(block_passages=40)
    )
    actual = {(row.doc_id, row.item_id) for row in leaks_df.collect()}

    doc_hashes = Words.of(pa.array(texts))
    item_hashes = Words.of(pa.array(map(" ".join, items)))
    benchmark_items = [
        BenchmarkItem(i, item_hashes[i].tolist(), item_hashes[i][-5:].tolist())
        for i in range(30)
    ]
    expected = {
        (doc_id, item.item_id)
        for doc_id in range(150)
        for item in benchmark_items
        if item.check(
            doc_hashes[doc_id], range(0, len(doc_hashes[doc_id]), 16), LeakSettings()
        )
    }
    assert actual <= expected <= {(i, i % 30) for i in range(120)}
    assert len(actual) >= 0.97 * len(expected) and len(expected) >= 115


def test_detects_short_item_in_many_docs_and_in_repetitive_text(spark):
    item = words(15, "shared")
    verbatim = " ".join(item)
    paraphrase = " ".join([*item[:7], "other", *item[8:]])
    texts = [
        f"{generate_text(n % 47, n)} {'' if n % 3 else verbatim} {generate_text(40, -n - 1)}"
        for n in range(900)
    ]
    # The repeated-word spam is synthetic test data.
    texts += [
        f"{'buy ' * n}{variant}{' buy' * 40}"
        for variant in (verbatim, paraphrase)
        for n in range(32)
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, texts), make_df(spark, [(1, verbatim)], BENCHMARK_SCHEMA)
    )
    expected = {n: 1.0 for n, text in enumerate(texts) if verbatim in text}
    expected |= {n: 14 / 15 for n, text in enumerate(texts) if paraphrase in text}
    assert collect_by_doc_id(leaks_df, "overlap") == expected


def test_detects_exact_matches_without_latent_retrieval_hit(spark):
    items = [
        " ".join(f"w{size}x{n}" for n in range(size)) for size in (1, 3, 8, 15, 70)
    ]
    texts = [f"{generate_text(7 * i, i)} {item}" for i, item in enumerate(items)]
    docs_df = make_docs_df(spark, [*texts, "w3x0 w3x1", "w3x2"])
    benchmark_df = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(docs_df, benchmark_df, LeakSettings(candidate_share=1e6))
    assert sorted(leaks_df.drop("text_hash").collect()) == [
        (n, n, 1.0, True) for n in range(5)
    ]


def test_blocks_are_batched_into_passes_by_byte_limit(spark, monkeypatch):
    items = [generate_text(60, f"item {i}") for i in range(3)]
    docs_df = make_docs_df(
        spark, [f"{generate_text(50, item)} {item}" for item in [*items, "clean"]]
    )
    benchmark_df = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    retriever_spy = Mock(wraps=decontamination._Retriever)
    monkeypatch.setattr(decontamination, "_Retriever", retriever_spy)
    for limit, blocks_per_pass in {LeakSettings.pass_bytes: [2], 1: [1, 1]}.items():
        retriever_spy.reset_mock()
        leaks_df = find_leaks(
            docs_df, benchmark_df, LeakSettings(block_passages=3, pass_bytes=limit)
        )
        assert sorted(leaks_df.drop("text_hash").collect()) == [
            (n, n, 1.0, True) for n in range(3)
        ]
        assert [
            len(call.args[0]) for call in retriever_spy.call_args_list
        ] == blocks_per_pass


def test_benchmark_items_are_not_tokenized_on_driver(spark, monkeypatch):
    items = [generate_text(70, f"item {i}") for i in range(2)]
    tokenize, driver_calls = Words.of.__func__, []
    monkeypatch.setattr(
        Words,
        "of",
        classmethod(lambda *args: driver_calls.append(1) or tokenize(*args)),
    )
    leaks_df = find_leaks(
        make_docs_df(spark, items), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(leaks_df, "item_id") == {0: 0, 1: 1} and not driver_calls


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = words(30, "question")
    paraphrase = " ".join(
        "other" if i % 5 in (1, 3) else w for i, w in enumerate(question)
    )
    docs_df = make_docs_df(
        spark,
        [f"{paraphrase}? It is forty two.", f"{paraphrase}? Who knows.", "forty two"],
    )
    benchmark_df = make_df(
        spark,
        [(7, " ".join(question), "Forty-two")],
        f"{BENCHMARK_SCHEMA}, answer string",
    )
    leaks = find_leaks(docs_df, benchmark_df).drop("text_hash").collect()
    assert list(map(tuple, leaks)) == [(0, 7, 0.6, True)]


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, suffix),
        (3, suffix),
        (None, generate_text(60, "no id")),
    ]
    benchmark_df = make_df(spark, rows, BENCHMARK_SCHEMA)
    assert_rows_preserved(
        drop_contaminated(odd_docs, benchmark_df), odd_docs.filter("doc_id != 5")
    )
    assert find_leaks(odd_docs, benchmark_df.limit(0)).collect() == []
    assert find_leaks(odd_docs.limit(0), benchmark_df).collect() == []


def test_benchmark_leaks_query_matches_substring_search(spark, corpus_dir):
    items = {
        item_id: text.casefold()
        for item_id, text in read_table(spark, corpus_dir, "benchmark").collect()
    }
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    expected = {
        doc_id: [k for k in sorted(items) if items[k] in t.casefold()]
        for doc_id, t in texts.items()
    }
    assert collect_by_doc_id(benchmark_leaks(spark, corpus_dir), "item_ids") == expected

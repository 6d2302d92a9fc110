"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.corpus import read_table
from shelfcast.llm.pii import PiiModel, find_pii, redact_pii
from shelfcast.llm.pii_candidates import Span
from shelfcast.llm.pii_examples import generate_synthetic_examples
from shelfcast.llm.queries import personal_data
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    collect_by_doc_id,
    make_df,
    make_docs_df,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._-+ (😀٣\n10",
    "a@b.c",
    "255",
    "256",
    "1.2.",
    "0000",
    "4111 1111 1111 1111",
    "+49 30",
]


def is_valid_match(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (k, *m.span())
        for k in REFERENCE_PATTERNS
        for m in re.finditer(REFERENCE_PATTERNS[k], text)
        if is_valid_match(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return PiiModel.from_examples()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=10
    )
)
def test_rule_based_spans_match_reference_patterns(model, texts):
    for text, spans in zip(
        texts, model.spans(pa.array(texts, pa.string())).to_pylist()
    ):
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if s["certain"]
        ] == find_reference_spans(text)


def test_held_out_precision_and_recall(model):
    texts, true_spans = zip(*generate_synthetic_examples(1500, seed=1))
    predicted = {
        (row_index, Span(span["kind"], span["start"], span["end"])): span["certain"]
        for row_index, spans in enumerate(model.spans(pa.array(texts)).to_pylist())
        for span in spans
    }
    expected = {
        (row_index, span)
        for row_index, spans in enumerate(true_spans)
        for span in spans
    }
    classifier_spans = {
        key for key, is_rule_based in predicted.items() if not is_rule_based
    }
    assert len(classifier_spans & expected) >= 0.96 * len(classifier_spans)
    assert len(predicted.keys() & expected) >= 0.96 * len(expected)


def test_redaction_depends_on_context(spark, model):
    cases = {
        "😀 call 415-555-0134 now": "😀 call [PHONE] now",
        "see order 415-555-0134 now": "see order 415-555-0134 now",
        "write to anna.berg [at] example [dot] org, please": "write to [EMAIL], please",
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
        "commit 9f86d081884c7d659a2feaa0c55ad015": "commit 9f86d081884c7d659a2feaa0c55ad015",
        "on 2021-03-14 at 10:15:00, version 2.0": "on 2021-03-14 at 10:15:00, version 2.0",
        "to 10.0.0.1@example.com.": "to [EMAIL].",
        "it +1 (269) 555-0196 4111111111111111 is": "it [PHONE] [CARD] is",
        f"{LONG_TEXT} a@example.com": f"{LONG_TEXT} [EMAIL]",
    }
    assert collect_by_doc_id(
        redact_pii(make_docs_df(spark, cases), model), "text"
    ) == dict(enumerate(cases.values()))


def test_scales_to_long_repetitive_input(model):
    texts = [unit * 100_000 + " @ 1.2.3 dot" for unit in ("a", "7", "a-", "0.")]
    assert model.spans(pa.array(texts[:3])).to_pylist() == [[], [], []]
    assert len(model.spans(pa.array(texts[3:]))[0]) == 25_000


def test_fits_model_on_labelled_rows(spark):
    rows = [
        (text, list(map(vars, spans)))
        for text, spans in generate_synthetic_examples(1500)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    fitted_model = PiiModel.fit(
        make_df(spark, [*rows, (None, None)], schema), max_rows=1200
    )
    assert fitted_model.redactions(pa.array(["ssn 234-56-7890"])).to_pylist() == [
        "ssn [SSN]"
    ]


def test_handles_edge_case_rows(odd_docs, model):
    assert_rows_preserved(find_pii(odd_docs, model), odd_docs, "pii")
    assert all(row.pii == [] for row in find_pii(odd_docs, model).collect())
    assert_rows_preserved(redact_pii(odd_docs, model), odd_docs)
    assert find_pii(odd_docs.limit(0), model).collect() == []


def test_personal_data_query_counts_and_hashes_rule_based_spans(spark, corpus_dir):
    texts = collect_by_doc_id(read_table(spark, corpus_dir, "documents"), "text")
    for row in personal_data(spark, corpus_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts

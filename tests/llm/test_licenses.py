import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.license_notices import Template
from shelfcast.llm.licenses import TemplateIndex, scan_licenses, token_frequencies
from shelfcast.llm.queries import LICENSE_PHRASES, license_labels
from shelfcast.llm.words import Vocabulary, Words
from tests.llm.texts import (
    LONG_TEXT,
    assert_rows_preserved,
    collect_by_doc_id,
    make_docs_df,
)


def sentences(min_words, max_words):
    return st.lists(
        st.sampled_from("abcd"), min_size=min_words, max_size=max_words
    ).map(" ".join)


def build_vocabulary(texts):
    return Vocabulary(Words.of(pa.array(texts)).shingles(2)[0])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(sentences(2, 9), min_size=1, max_size=4),
    st.lists(sentences(0, 40), max_size=4),
    st.sampled_from([0.3, 0.6, 0.8, 1.0]),
    st.integers(0, 9),
)
def test_template_index_matches_brute_force_for_any_token_order(
    notices, texts, threshold, seed
):
    vocabulary = build_vocabulary(notices)
    frequencies = np.random.default_rng(seed).integers(0, 5, len(vocabulary))
    index = TemplateIndex(
        [Template(t, t) for t in notices], vocabulary, frequencies, threshold
    )
    for text, matches in zip(
        texts, index.matches(Words.of(pa.array(texts, pa.string()))).to_pylist()
    ):
        tokens = list(pairwise(text.split()))
        expected = []
        for start in range(0, max(len(tokens) - index.stride, 1), index.stride):
            for notice in notices:
                notice_tokens = set(pairwise(notice.split()))
                containment = len(
                    notice_tokens & set(tokens[start : start + 2 * index.stride])
                ) / len(notice_tokens)
                expected += [(notice, start, containment)] * (containment >= threshold)
        assert [(m["label"], m["word"], m["containment"]) for m in matches] == expected


def test_token_frequencies_are_aggregated_across_docs(spark):
    docs_df = make_docs_df(spark, ["a b a b c", None, "b", "c A-B"])
    assert sorted(token_frequencies(docs_df, build_vocabulary(["a b c d"]))) == [
        0,
        1,
        3,
    ]


def test_distinguishes_similar_license_notices(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl"
        ],
        "You can redistribute it and/or modify it under the terms of the GNU Lesser\n"
        "General Public License as published by the Free Software Foundation": ["lgpl"],
        "Permission is hereby granted, free of charge, to any human obtaining a copy of this "
        "software and associated documentation files (the 'Software'), to deal in the Software "
        "without restriction": ["mit"],
        "Licensed under the Other License, Version 2.0; some rights reserved.": [],
        f"{LONG_TEXT} All rights reserved. CC BY-SA": [
            "all-rights-reserved",
            "cc-by-sa",
        ],
    }
    actual = collect_by_doc_id(
        scan_licenses(make_docs_df(spark, cases), {}), "licenses"
    )
    assert actual == dict(enumerate(cases.values()))


def test_handles_edge_case_rows(odd_docs):
    scanned_df = scan_licenses(
        odd_docs.withColumnRenamed("rank", "matches"), LICENSE_PHRASES
    )
    assert_rows_preserved(scanned_df, odd_docs, "rank")
    for row in scanned_df.collect():
        words = re.findall("[a-z]+", row.text or "")
        assert (row.n_words, row.licenses, row.license_score) == (len(words), [], 0)
    assert scan_licenses(odd_docs.limit(0), LICENSE_PHRASES).collect() == []


def test_license_labels_query_reports_phrase_positions(spark, tmp_path):
    texts = [
        "x CC-BY_nc; Under the\nMIT license. cc by nc, all rights reserved",
        "écc by nc—no cc by",
        "nc apache license version 20",
    ]
    make_docs_df(spark, texts).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(map(tuple, license_labels(spark, str(tmp_path)).collect())) == [
        (0, 14, 3, 1, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (1, 5, 0, None, None, "", "", 0.0),
        (2, 5, 0, None, None, "", "", 0.0),
    ]

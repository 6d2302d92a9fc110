import hashlib
import os
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bpe import DEFAULT_FILE, WordTokenizer, decode_tokens, encode_texts
from shelfcast.llm.corpus import read_table
from shelfcast.llm.queries import token_digests
from tests.llm.texts import assert_rows_preserved, collect_by_doc_id, make_df, words

TEXT_FRAGMENTS = [
    *"aaeenst'.,!<|>/ \n\t1²½İıſßẞΣς\u0301\u0338\u00a0\u00ad\u0085\u001c\u2028\u3000\0漢😀",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'ll",
        "'S",
        "ing",
        "the",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_with_reference(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=20,
    )
)
def test_encode_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == encode_with_reference(library, texts)


def test_encode_matches_reference_on_latin_and_repeated_characters(tokenizer, library):
    texts = [f"{c} a{c}b {c}{c}. ,{c}" for c in map(chr, range(0x250))]
    texts += [unit * count for unit in ("a", "ha", "!", "o") for count in range(1, 70)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_merge_fallback_runs_only_for_incorrect_proposals(
    tokenizer, library, monkeypatch
):
    table = tokenizer.table
    sample = sorted(set(words(3000, 1)))
    propose_spy = Mock(wraps=table.propose)
    merge_spy = Mock(wraps=table.merge_in_lockstep)
    with monkeypatch.context() as patch:
        patch.setattr(type(table), "propose", propose_spy)
        patch.setattr(type(table), "merge_in_lockstep", merge_spy)
        encoded = table.encode(pa.array(sample)).to_pylist()
    assert encoded == encode_with_reference(library, sample)
    word_indices, proposed_ids = table.propose(*propose_spy.call_args.args)
    is_mismatch = [
        proposed_ids[word_indices == i].tolist() != ids for i, ids in enumerate(encoded)
    ]
    assert (merge_spy.call_args.args[1] > 0).tolist() == is_mismatch
    assert 0 < sum(is_mismatch) < len(sample)


def test_handles_edge_case_rows(odd_docs, tokenizer, library):
    result_df = decode_tokens(encode_texts(odd_docs, tokenizer), tokenizer)
    assert_rows_preserved(result_df, odd_docs, "token_ids")
    for row in result_df.collect():
        assert [row.token_ids] == encode_with_reference(library, [row.text])
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
    assert encode_texts(odd_docs.limit(0), tokenizer).collect() == []


def test_decoding_skips_unknown_ids(spark, tokenizer):
    tokens_df = make_df(
        spark,
        [(1, None), (2, [0, None, -1, 10**6, 1])],
        "doc_id int, token_ids array<int>",
    )
    assert collect_by_doc_id(decode_tokens(tokens_df, tokenizer), "decoded") == {
        1: None,
        2: '! "',
    }


def test_rejects_unsupported_tokenizer_file():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_query_matches_reference(spark, sample_dir, library):
    texts = collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    expected = set()
    for doc_id, ids in zip(texts, encode_with_reference(library, texts.values())):
        digest_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(t.encode()).hexdigest() for t in digest_inputs),
            )
        )
    assert set(map(tuple, token_digests(spark, sample_dir).collect())) == expected

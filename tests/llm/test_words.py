import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.batches import iter_slices
from shelfcast.llm.trees import BoostedTrees
from shelfcast.llm.words import Vocabulary, Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAB1é— ,\n\0", max_size=40), max_size=5))
def test_hashes_match_iff_words_match(texts):
    tokenized = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], ascii_rules=True
    )
    expected = [re.findall("[ab1é—]+", (text or "").lower()) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    all_words = [word for text in expected for word in text]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


def test_tokenization_ignores_case_and_unicode_punctuation():
    tokenized = Words.of(pa.array(["„Große“\u00a0ÉTÉ—x、y", "GROSSE été, x y"]))
    assert tokenized[0].tolist() == tokenized[1].tolist()


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words.of(pa.array(variants)).hashes)) == 41


def test_shingles_do_not_cross_document_boundaries():
    shingles, counts = Words.of(pa.array(["a b c", "d", "b c", "c b"])).shingles(2)
    assert counts.tolist() == [2, 0, 1, 1]
    assert shingles[1] == shingles[2] != shingles[3]


def test_vocabulary_lookup_skips_unknown_hashes():
    known_hashes = np.array([5, 9], np.uint64)
    query_hashes = np.array([9, 5 + Vocabulary.TABLE_SIZE, 7, 5], np.uint64)
    assert [
        indices.tolist() for indices in Vocabulary(known_hashes).find(query_hashes)
    ] == [[0, 3], [1, 0]]


def test_slices_cover_every_value_once():
    texts = ["aaaa", None, "b" * 30, "", "cc"]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 10)]
    assert batches == [texts[:3], texts[3:]]


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((2000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:1500], labels[:1500])
    assert ((trees.margins(features[1500:]) > 0) == labels[1500:]).mean() > 0.96

"""Encode and decode full texts using a `tokenizers` BPE file with an end-of-word suffix.

Output matches that library's, but only its Unicode rules are used; tokens come from `MergeTable`.
Each task splits and reassembles its texts with Arrow and encodes each distinct word once. There is
no shuffle, and only the vocabulary is broadcast.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfcast.llm.batches import (
    make_batch_udf,
    list_array,
    broadcast_model,
    iter_slices,
)
from shelfcast.llm.merges import MergeTable
from shelfcast.llm.words import counts_to_offsets

DEFAULT_FILE = "word_bpe_49k.json"
# Larger slices contain more repeated words, which makes deduplication more effective.
SLICE_SIZE = 4 << 20
# Pre- and post-processing steps that a supported tokenizer file must specify.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Excludes the printable Latin characters that all Unicode libraries normalize and case-fold alike.
NOT_PLAIN_LATIN = "[^!-~¡-įı-ſ]"


class WordTokenizer:
    """BPE tokenizer loaded once on the driver. Executors do not need access to the file."""

    def __init__(self, path: str | None = None):
        """Load the tokenizer from `path`, which defaults to `$TOKENIZER_DIR/word_bpe_49k.json`."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]
        hf_tokenizer = Tokenizer.from_str(content)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        self.tokens = pa.array(
            map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size()))
        )
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]
        self._specials = {t["content"]: t["id"] for t in config["added_tokens"]}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._needs_library = "|".join(
            [NOT_PLAIN_LATIN, *map(re.escape, longest_first)]
        )
        self._at_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return _encode_pieces(
            pc.ascii_split_whitespace(texts.fill_null("")), self._encode_chunks
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Lowercase, pre-tokenize and encode chunks. Most are a word plus optional punctuation."""
        use_fallback = pc.match_substring_regex(chunks, self._needs_library)
        lowered = pc.utf8_lower(chunks)
        delimited = pc.replace_substring(
            pc.replace_substring(lowered, ",", " ,"), ".", " ."
        )
        use_regex = pc.invert(pc.match_substring_regex(lowered, r"^\pL*[,.]?$"))
        regex_split = pc.replace_substring_regex(
            lowered.filter(use_regex), WORD_PATTERN, r"\0 "
        )
        fallback = pa.array(
            map(self._spaced, chunks.filter(use_fallback).to_pylist()), chunks.type
        )
        delimited = pc.replace_with_mask(delimited, use_regex, regex_split)
        delimited = pc.replace_with_mask(delimited, use_fallback, fallback)
        return _encode_pieces(pc.split_pattern(delimited, " "), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        special_idx = pc.index_in(words, pa.array(list(self._specials), words.type))
        ids = pa.array(
            ([token_id] for token_id in self._specials.values()), pa.list_(pa.int32())
        )
        word_idx = pa.array(np.arange(len(words), dtype=np.int32) + len(ids))
        return pa.concat_arrays([ids, self.table.encode(words)]).take(
            special_idx.fill_null(word_idx)
        )

    def _spaced(self, chunk: str) -> str:
        """Pre-tokenize a chunk into space-delimited special tokens and normalized words."""
        words = []
        for part in self._at_specials.split(chunk):
            if part in self._specials:
                words.append(part)
            else:
                pieces = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += (word for word, _ in pieces)
        return " ".join(words)


def encode_texts(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add `token_ids` by encoding `text`, without adding special tokens or truncating.

    Null and empty texts produce no tokens. Special tokens in the text map to their ids. Rows are
    encoded independently, including duplicates, and an empty input produces an empty result.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, tokenizer.encode, "array<int>", SLICE_SIZE
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_tokens(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add `decoded`, the space-joined tokens of `token_ids`, matching a tokenizer with no decoder.

    An empty list decodes to an empty string and a null list to null. Null or unknown ids are
    skipped.
    """
    decode_udf = make_batch_udf(
        encoded.sparkSession, partial(_decode, tokenizer.tokens), "string"
    )
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace `text` with the output columns of `encode_texts` and `decode_tokens` in one pass.

    The output is several times larger than the input, so it is yielded one slice at a time.
    """
    df = docs.drop("token_ids", "decoded")
    bc_model = broadcast_model(docs.sparkSession, tokenizer)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("text")
            for texts in iter_slices(batch["text"], SLICE_SIZE):
                ids = bc_model.value.encode(texts)
                encoded = passthrough.slice(0, len(texts)).append_column(
                    "token_ids", ids
                )
                yield encoded.append_column(
                    "decoded", _decode(bc_model.value.tokens, ids)
                )
                passthrough = passthrough.slice(len(texts))
            pa.default_memory_pool().release_unused()

    new_fields = StructType.fromDDL("token_ids array<int>, decoded string")
    return df.mapInArrow(
        round_trip_batches, StructType([*df.drop("text").schema, *new_fields])
    )


def _encode_pieces(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each string in the lists with its token ids, encoding each distinct string once."""
    dict_encoded = pieces.flatten().dictionary_encode()
    piece_ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    offsets = counts_to_offsets(pc.list_value_length(pieces).to_numpy())
    return pa.ListArray.from_arrays(piece_ids.offsets.take(offsets), piece_ids.values)


def _decode(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    unknown_idx = np.flatnonzero((ids < 0) | (ids >= len(tokens)))
    counts = np.diff(offsets - np.searchsorted(unknown_idx, offsets))
    texts = pc.binary_join(
        list_array(tokens.take(np.delete(ids, unknown_idx)), counts), " "
    )
    return pc.if_else(lists.is_valid(), texts, None) if lists.null_count else texts


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "normalized")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or config["decoder"]
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE files with word ends are supported"
        )

"""Synthetic text generators, DataFrame helpers and edge-case rows for the corpus tests."""

import random
from collections import Counter

from shelfcast.cluster import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
STOP_WORDS = "the of and to in is".split()
CONFLICTING_COLUMNS = "rank row slot host rule label node count terms evidence pii toxicity token_ids".split()


def words(num_words: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(original: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    rng, edited = random.Random(seed), list(original)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + num_deleted] = words(num_inserted, rng.random())
    return edited


def make_df(spark, rows, schema="doc_id bigint, text string"):
    return create_small_dataframe(spark, rows, schema).coalesce(2)


def make_docs_df(spark, texts):
    return make_df(spark, enumerate(texts))


def collect_by_doc_id(df, column: str) -> dict:
    return {row.doc_id: row[column] for row in df.collect()}


def assert_rows_preserved(result_df, docs_df, *ignored_cols: str) -> None:
    """Assert that rows match on the input columns, except `ignored_cols`, and column names are unique."""
    compared_cols = [name for name in docs_df.columns if name not in ignored_cols]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(result_df.select(compared_cols).collect()) == Counter(
        docs_df.select(compared_cols).collect()
    )


LONG_TEXT = generate_text(120_000, "long")
EDGE_CASE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)
EDGE_CASE_ROWS = [
    (*row, *CONFLICTING_COLUMNS)
    for row in [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n?!", "en", "a", 4),
        (4, "one", None, "a", 3),
        (5, LONG_TEXT, "en", None, len(LONG_TEXT)),
        (6, generate_text(60, "twice"), "en", "b", None),
        (6, generate_text(60, "twice"), "en", "b", None),
        (7, generate_text(60, "twice"), "de", "b", 1),
        (8, "x" * 100_000, "en", "a", 100_000),
        (None, generate_text(60, "no id"), "en", "a", 2),
    ]
]

import os

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, make_df


@pytest.fixture(scope="session")
def corpus_dir():
    """Path to the sample dataset with 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in each column, empty and long texts, duplicates and column name clashes."""
    return make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)

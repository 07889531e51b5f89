"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_corpus_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus_df(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")

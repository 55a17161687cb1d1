"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm.corpus import edge_case_docs, table
from tillbook.llm.documents import read_documents


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_documents(spark, corpus_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    return dict(corpus.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, edge_case_docs(), clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], clashing=True)

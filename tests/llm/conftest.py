"""Shared fixtures for the test corpus directories."""

import pytest

from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def corpus(retail: str) -> str:
    """Path to a corpus of 1,000 documents with pages, labels and a benchmark."""
    return retail


@pytest.fixture(scope="session")
def small_corpus(small_retail: str) -> str:
    """Path to a corpus of 200 documents with the same tables as ``corpus``."""
    return small_retail


@pytest.fixture(scope="session")
def large_corpus(large_retail: str) -> str:
    """Path to a corpus of 10,000 documents with the same tables as ``corpus``."""
    return large_retail


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a corpus in which every table is empty."""
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))

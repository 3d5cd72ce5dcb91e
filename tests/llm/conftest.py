"""Shared corpus fixtures for the operator tests."""

import pytest

from riskloom.llm.tables import load_corpus_table
from tests.llm.support import make_edge_case_documents
from tests.support import collect_rows


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Also force joins instead of broadcasts for document lists and all but a few model entries."""
    monkeypatch.setattr("riskloom.llm.corpus.BROADCAST_KEYS", 0)
    monkeypatch.setattr("riskloom.llm.token_join.COMMON_ENTRIES", 50)
    monkeypatch.setattr("riskloom.llm.sharded_counts.BROADCAST_ENTRIES", 0)
    monkeypatch.setattr("riskloom.llm.sharded_counts._PASS_TEXT_BYTES", 2000)


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark).coalesce(2)


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def corpus(spark, tables):
    """Return the documents table as a mapping from document ID to text."""
    return dict(
        collect_rows(
            load_corpus_table(spark, tables, "documents").select("doc_id", "text")
        )
    )

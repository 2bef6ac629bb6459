"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from zonewright.llm import batches, jobs


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Lower the chunk size so that even a small corpus is processed in multiple chunks."""
    monkeypatch.setattr(batches, "CHUNK_BYTES", 5000)

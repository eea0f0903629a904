"""Fixtures for the corpus operators."""

import pytest

from tickloom.llm.subwords import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()

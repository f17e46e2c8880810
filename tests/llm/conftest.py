"""Fixtures for the corpus operators."""

import pytest

from pacemill.llm.tokens import Vocabulary
from tests.llm.corpus import documents


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json")

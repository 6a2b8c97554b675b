"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from panelspark.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, vocabulary_path


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))

"""Fixtures for the sample corpus and tokenizers."""

import os

import pytest
from tokenizers import Tokenizer

from buyerlens.llm.queries import BYTE_PAIR_FILE
from buyerlens.llm.tokens import Encoder


@pytest.fixture(scope="session")
def corpus_dir(data_dirs) -> str:
    return data_dirs["medium"]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encoder(tokenizer_dir) -> Encoder:
    return Encoder.from_file(f"{tokenizer_dir}/{BYTE_PAIR_FILE}")


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a function that encodes text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_PAIR_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

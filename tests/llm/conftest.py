import os

import pyarrow.parquet as pq
import pytest
import tokenizers

from skillatlas.llm.tokenizer import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that gets token IDs from ``tokenizers`` with default settings."""
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(
        os.path.join(sample_dir, f"{name}.parquet")
    ).to_pylist()

import os

import pytest

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer():
    return TOKENIZER


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column whose name clashes with a result."""

    def build(rows):
        rows = [(k, text, "made up", len(text or "")) for k, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words string, n_chars long")

    return build

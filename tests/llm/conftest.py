import os

import pytest

ALPHABET = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0. It has a clashing extra column."""

    def build(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values()), 1) for i, t in enumerate(texts)]
        more = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{more}, id long")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

"""Small tables for the operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Make a documents table from texts; an unrelated column named like a helper's comes along."""

    def make(rows, start: int = 0):
        numbered = [(i, row, "x") for i, row in enumerate(rows, start)]
        return spark.createDataFrame(numbered, "doc_id long, text string, id string").repartition(3)

    return make

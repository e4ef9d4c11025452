"""Documents that the tests of this folder share."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "One", "two words", "a\x00b c", "é" * 5000, "x " * 3000, "日本語 の テキスト です ね"]


@pytest.fixture(scope="session")
def words() -> list[str]:
    """An invented vocabulary."""
    rng = random.Random(5)
    return ["".join(rng.choices("aeioubcdflmnrst", k=rng.randint(2, 8))) for _ in range(3000)]


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, ids counting from 0, or from (id, text) rows."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build

"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``{doc_id: text}`` or ``[(doc_id, text), ...]``."""
    def build(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame(
            [(i, t, "en", "made-up", len(t) if t is not None else None) for i, t in rows], DOC_SCHEMA)
    return build


@pytest.fixture
def prose():
    """Made-up prose: ``prose(seed, words)`` gives the same text each time."""
    def write(seed: int, words: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 9))) for _ in range(words))
    return write

"""Small document and vector tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows; ``score`` and ``size`` are columns that only clash by name."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, None, s, None if t is None else len(t), None, "x") for i, t, s in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def words():
    """Invented texts: word(seed, n) gives n words."""
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en"]

    def text(seed, n):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(n))
    return text


@pytest.fixture(scope="session")
def odd_docs(make_docs, words):
    """NULL ids, texts and sources, empty and blank texts, a repeated row and one very long text."""
    rows = [(i, words(i, 5 + 7 * i), f"s{i % 3}") for i in range(1, 12)]
    rows += [(20, None, "s0"), (21, "", None), (22, " \n\t ", "s1"), (None, words(1, 12), "s1"),
             (None, None, None), (1, words(1, 12), "s1"), (23, words(9, 40_000), "s2"), (24, words(3, 26), "s0")]
    return make_docs(rows)

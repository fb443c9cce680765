"""Helpers for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

#: Texts that are odd in one way or another; all are made up for the tests.
ODD_TEXTS = [
    None, "", " \t\n ", "word", "a b", "Ein Wort hier und dort \U0001f600 " * 3, "x" * 50_000,
    "same line here\nsame line here\n\nsame line here", "1" * 20_000, "a@" * 3_000, "<|endoftext|> token", "\x00 \x1f\x85 b",
    "İstanbul ẞ ﬁ Ǆ", "the cat sat on the mat " * 40,
]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, a repeated row, a row without an id, and a column with a name used inside operators."""
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (None, "no id but some text to read", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, start int")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    """The small documents table."""
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))


@pytest.fixture(scope="session")
def texts(documents) -> dict:
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}

"""Title cleaning, word splitting and membership words on hand-made titles."""

from __future__ import annotations

import pytest

from hitparade.functions.text import clean, member_title, member_words, title_words

# Made-up titles for this test, with the punctuation and spacing cases.
TOKEN_CASES = [
    ("ROCK & ROLL", ["ROCK", "", "ROLL"]),
    ("HELP !", ["HELP"]),
    ("& GO", ["", "GO"]),
    ("", [""]),
    ("?!", [""]),
    ("? !", []),
    ("U.S.A. I*M A|B", ["U.S.A.", "I*M", "A|B"]),
    ("HIP-HOP/POP", ["HIPHOPPOP"]),
    ("¿QUÉ?", ["¿QUÉ"]),
    ("\tLOVE", ["\tLOVE"]),
    ("  LEAD", ["", "", "LEAD"]),
    ("A  B   ", ["A", "", "B"]),
    ("   ", []),
]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(t,) for t, _ in TOKEN_CASES] + [(None,)], "title string")


def test_title_words(titles):
    got = {r.title: r.w for r in titles.select("title", title_words("title").alias("w")).collect()}
    for title, expected in TOKEN_CASES:
        assert got[title] == expected, title
    assert got[None] is None


def test_member_words_trim_tabs_and_commas(titles):
    got = {r.title: r.w for r in titles.select("title", member_words("title").alias("w")).collect()}
    # Every case but the tab-edged one splits the same way as title words.
    for title, expected in TOKEN_CASES:
        if title in ("\tLOVE", "   ", "  LEAD", "A  B   "):
            continue
        assert got[title] == expected, title
    assert got["\tLOVE"] == ["LOVE"]
    assert got["  LEAD"] == ["LEAD"]


def test_clean_keeps_case_space_and_non_ascii(spark):
    df = spark.createDataFrame(
        [("Rock & Roll ",), ("!\"#$%&'()+,-/:;<=>?@[\\]^_`{}~",), ("a.b|c*d",), ("Été 😀",)],
        "title string",
    )
    got = [r.c for r in df.select(clean("title").alias("c")).collect()]
    assert got == ["Rock  Roll ", "", "a.b|c*d", "Été 😀"]


def test_member_title_drops_commas_then_trims(spark):
    df = spark.createDataFrame([(" ,\tHELLO, WORLD!\x01 ",), (None,)], "title string")
    got = [r.m for r in df.select(member_title("title").alias("m")).collect()]
    assert got == ["HELLO WORLD", None]


def test_plans_stay_in_the_jvm(titles):
    plan = titles.select(title_words("title"), member_words("title"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan

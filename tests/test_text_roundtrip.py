"""Entries rendered as delivered text files, scanned and parsed back."""

from __future__ import annotations

import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.functions.text import words
from hitparade.operators.lines import parse_entries, tag_lines

from helpers import rows


def test_on_malformed_policies(spark):
    # Made-up lines for this test.
    lines = spark.createDataFrame([(1, "1,'A','S',1"), (2, "junk")], "line_id long, value string")
    assert sorted(rows(parse_entries(lines, "keep"))) == [(1, "A", "S", 1), (2, "Failure: ", "malformed", -1)]
    assert rows(parse_entries(lines, "drop")) == [(1, "A", "S", 1)]
    with pytest.raises(Exception, match="chart line is not ok"):
        parse_entries(lines, "fail").collect()
    with pytest.raises(ValueError):
        parse_entries(lines, "ignore")


def java_split_on_space(s: str) -> list[str]:
    """Java's String.split(" "): trailing empty strings removed, except that an
    empty input gives one empty string."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t,.", max_size=12), min_size=50, max_size=50))
def test_words_match_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split_on_space(t), repr(t)

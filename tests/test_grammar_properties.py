"""Random lines from the grammar's special characters: Spark's Java pattern
and the RE2 restatement in the reference SQL must agree on every line."""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.operators.lines import tag_lines
from hitparade.plans.reference_sql import TAG_CHART_LINES

# Made-up line fragments: quotes, commas, digits, D, backslash, white space.
FRAGMENTS = ["'", ",", "1", "0", "D", "\\", " ", "\t", "x", "A", "''", "',", ",'", "1,'A','S',1"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=150, max_size=150))
def test_java_pattern_and_re2_restatement_agree(spark, lines):
    frame = pd.DataFrame({
        "line_id": range(len(lines)),
        "source_file": ["f.txt"] * len(lines),
        "line_no": range(1, len(lines) + 1),
        "value": lines,
        "arrived_at": pd.Timestamp("2024-01-01"),
    })
    con = duckdb.connect()
    con.register("chart_lines", frame)
    expected = {r[0]: r[1:] for r in con.execute(TAG_CHART_LINES).fetchall()}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    got = {r.line_id: (r.status, r.artist, r.title, r.flag, r.raw) for r in tag_lines(df).collect()}
    assert got == expected

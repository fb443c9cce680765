"""The seven reports and the word list on a small hand-worked chart."""

from __future__ import annotations

import pytest

from hitparade.operators import counts as C
from hitparade.operators import reports as R

from helpers import entries_df, rows

# A made-up chart of eight entries whose reports were worked out by hand.
GOLDEN = [
    ("ALPHA", "LOVE LOVE ME", 1),
    ("ALPHA", "BABY, I*M YOURS!", 0),
    ("ALPHA", "NIGHT TRAIN", 1),
    ("BETA", "NIGHT TRAIN", 1),
    ("BETA", "THE LOVE OF MY BABY", 0),
    ("GAMMA, JR.", "MR. NIGHT (PART 1)", 0),
    ("DELTA", "ROCK & ROLL LOVE", 1),
    ("DELTA", "LOVELY Love", 0),
]

WORDS = ["LOVE", "NIGHT", "BABY", "TRAIN", "1", "LOVELY", "Love", "MR.", "PART", "ROCK", "ROLL", "YOURS"]
COUNTS = [4, 3, 2, 2, 1, 1, 1, 1, 1, 1, 1, 1]
R4 = [200 / 3, 200 / 3, 0.0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0, 100.0, 0.0]
R5 = [200 / 3, 200 / 3, 0.0, 200 / 3, 0.0, 0.0, 0.0, 0.0, 0.0, 100 / 3, 100 / 3, 0.0]
R6_WORDS = ["LOVE", "NIGHT", "BABY", "TRAIN", "", "1", "I*M", "LOVELY", "Love", "ME", "MR.", "MY", "OF", "PART", "ROCK"]


@pytest.fixture(scope="module")
def golden(spark):
    return entries_df(spark, GOLDEN)


def _close(a, b):
    return (a is None and b is None) or abs(a - b) < 1e-9


def test_word_list_and_top_words(golden):
    ranked = sorted(rows(R.ranked_word_counts(golden)), key=lambda r: r[2])
    assert [r[0] for r in ranked] == WORDS
    assert [r[1] for r in ranked] == COUNTS
    assert [r[2] for r in ranked] == list(range(1, 13))
    top = rows(R.top_words(golden))
    assert [(r[1], r[2]) for r in sorted(top)] == list(zip(WORDS, COUNTS))


def test_artists(golden):
    assert sorted(rows(R.top_artists(golden))) == [
        (1, "ALPHA", 3), (2, "BETA", 2), (3, "DELTA", 2), (4, "GAMMA, JR.", 1)]
    assert sorted(rows(R.top_hit_artists(golden))) == [(1, "ALPHA", 2), (2, "BETA", 1), (3, "DELTA", 1)]


def test_word_hit_rate_and_share(golden):
    r4 = sorted(rows(R.word_hit_rate(golden)))
    r5 = sorted(rows(R.word_hit_share(golden)))
    assert [r[1] for r in r4] == WORDS and [r[1] for r in r5] == WORDS
    assert all(_close(r[3], e) for r, e in zip(r4, R4))
    assert all(_close(r[3], e) for r, e in zip(r5, R5))


def test_token_and_title_ratios(golden):
    r6 = sorted(rows(R.token_vocabulary_ratio(golden)))
    assert [r[1] for r in r6] == R6_WORDS
    assert _close(r6[0][3], 400 / 18) and _close(r6[-1][3], 100 / 18)
    r7 = sorted(rows(R.title_hit_ratio(golden)))
    assert [(r[1], r[2]) for r in r7] == [("NIGHT TRAIN", 2), ("LOVE LOVE ME", 1), ("ROCK & ROLL LOVE", 1)]
    assert _close(r7[0][3], 200 / 7) and _close(r7[1][3], 100 / 7)


def test_combined_report_equals_single_reports(golden):
    combined = rows(R.chart_report(golden))
    singles = []
    for section, df in [("R1", R.top_words(golden)), ("R2", R.top_artists(golden)),
                        ("R3", R.top_hit_artists(golden))]:
        singles += [(section, r[0], r[1], r[2], None) for r in rows(df)]
    for section, df in [("R4", R.word_hit_rate(golden)), ("R5", R.word_hit_share(golden)),
                        ("R6", R.token_vocabulary_ratio(golden)), ("R7", R.title_hit_ratio(golden))]:
        singles += [(section, *r) for r in rows(df)]
    assert sorted(combined, key=str) == sorted(singles, key=str)


def _sections(spark, data):
    df = entries_df(spark, data)
    out = {}
    for r in rows(R.chart_report(df)):
        out.setdefault(r[0], []).append(r[1:])
    return out, df


def test_single_non_hit(spark):
    sections, _ = _sections(spark, [("A", "LOVE", 0)])
    assert "R3" not in sections and "R7" not in sections
    assert sections["R4"] == [(1, "LOVE", 1, 0.0)]
    assert sections["R5"] == [(1, "LOVE", 1, None)]


def test_repeated_hit(spark):
    sections, _ = _sections(spark, [("A", "LOVE", 1), ("A", "LOVE", 1)])
    assert sections["R4"] == [(1, "LOVE", 2, 100.0)]
    for name in ("R5", "R6", "R7"):
        assert sections[name][0][3] == 200.0


def test_only_stop_word(spark):
    sections, df = _sections(spark, [("A", "THE", 1)])
    assert not {"R1", "R4", "R5"} & set(sections)
    assert rows(R.ranked_word_counts(df)) == []
    assert sections["R6"] == [(1, "THE", 1, 100.0)]
    assert sections["R7"] == [(1, "THE", 1, 100.0)]


def test_tab_edged_word(spark):
    sections, _ = _sections(spark, [("A", "\tLOVE", 1)])
    assert sections["R1"] == [(1, "\tLOVE", 1, None)]
    assert sections["R4"] == [(1, "\tLOVE", 1, None)]
    assert sections["R5"] == [(1, "\tLOVE", 1, 0.0)]


@pytest.mark.parametrize("stop_words", [("LOVE", "NIGHT", "BABY", ""), ("LOVE", "LOVE"), ()])
def test_stop_words_leave_room_for_k_words(golden, stop_words):
    report = [r[1:4] for r in rows(R.chart_report(golden, 2, stop_words)) if r[0] == "R1"]
    assert sorted(report) == sorted(rows(R.top_words(golden, 2, stop_words))) and len(report) == 2


def test_rows_without_a_chart_are_counted_but_have_no_percentages(spark):
    from pyspark.sql import functions as F

    entries = entries_df(spark, GOLDEN).select(F.lit(None).cast("string").alias("chart_code"), "artist", "title", "flag")
    got = rows(R.chart_report_by(entries))
    expected = rows(R.chart_report(entries))
    assert sorted(r[1:5] for r in got) == sorted(r[:4] for r in expected)
    assert {r[5] for r in got} == {None}


def test_report_by_chart_equals_report_of_each_chart(spark, sf0001):
    from pyspark.sql import functions as F

    from hitparade.sources.tables import read_entries

    # The entries split into three made-up charts by entry id, plus the golden chart.
    entries = read_entries(spark, sf0001).withColumn(
        "chart_code", F.concat(F.lit("C"), (F.col("entry_id") % 3).cast("string")))
    golden = entries_df(spark, GOLDEN).select(
        F.lit("GOLD").alias("chart_code"), "artist", "title", "flag")
    both = entries.select("chart_code", "artist", "title", "flag").unionByName(golden)
    by_chart = rows(R.chart_report_by(both))
    for code in ("C0", "C1", "C2", "GOLD"):
        got = [r[1:] for r in by_chart if r[0] == code]
        expected = rows(R.chart_report(both.where(F.col("chart_code") == code)))
        assert sorted(got, key=str) == sorted(expected, key=str), code

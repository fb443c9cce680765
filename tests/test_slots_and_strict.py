"""Chart slots (current chart, quality rules) and the strict parse's failure."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hitparade.operators.slots import latest_per_slot, merge_latest, quality_check
from hitparade.plans import batch, history
from hitparade.plans.chart_table import YearlyTable
from hitparade.sources.tables import read_entries

from helpers import rows, same_rows

SCHEMA = ("entry_id long, chart_code string, chart_week date, position int, artist string, "
          "title string, flag int, loaded_at timestamp_ntz")
W = dt.date(2020, 1, 4)
T = dt.datetime(2020, 1, 5, 9, 0, 0)

# Made-up entries, each breaking one or more data rules.
ROWS = [
    (1, "T", W, 1, "A", "X", 1, T),
    (1, "T", W, 1, "A", "X", 1, T),                                # exact copy
    (2, "T", W, 1, "A", "X (FIX)", 1, T + dt.timedelta(days=3)),   # later correction
    (3, "T", W, 2, " B", None, None, T),                           # padded artist, nulls
    (4, "T", W, 2, "B", "Y", 2, T),                                # same time, larger id wins
    (5, "T", W, 3, None, "Z", 0, T + dt.timedelta(days=57)),       # late load
]


def test_latest_per_slot_keeps_newest_and_nulls(spark):
    got = sorted(rows(latest_per_slot(spark.createDataFrame(ROWS, SCHEMA))))
    assert [r[0] for r in got] == [2, 4, 5]
    assert got[2][4] is None


def test_merge_equals_all_at_once(spark, sf001):
    entries = read_entries(spark, sf001)
    cut = dt.datetime(2019, 1, 1)
    first = latest_per_slot(entries.where(entries.loaded_at < cut))
    merged = merge_latest(first, entries.where(entries.loaded_at >= cut))
    assert same_rows(rows(merged), rows(latest_per_slot(entries)))
    again = merge_latest(merged, entries.where(entries.loaded_at >= cut))
    assert same_rows(rows(again), rows(merged))


def test_quality_rules(spark):
    got = dict(rows(quality_check(spark.createDataFrame(ROWS, SCHEMA))))
    assert got == {
        "null_artist": 1, "null_title": 1, "null_flag": 1, "bad_flag": 1, "padded_artist": 1,
        "repeated_row": 1, "superseded": 2, "late_load": 1,
    }


def test_quality_rules_on_no_rows(spark):
    got = dict(rows(quality_check(spark.createDataFrame([], SCHEMA))))
    assert set(got.values()) == {0} and len(got) == 8


def test_strict_parse_fails_and_writes_nothing(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "strict")
    with pytest.raises(batch.BadLineError, match="line_id="):
        batch.parse_lines_strict(spark, sf0001, out_dir=out)
    assert glob.glob(os.path.join(out, "**", "*.parquet"), recursive=True) == []


def years_of(table: str) -> dict[str, list[str]]:
    return {os.path.basename(y): sorted(os.listdir(y)) for y in glob.glob(f"{table}/chart_year=*")}


def test_a_merge_writes_only_the_years_it_touches(spark, sf0001, scratch_dir):
    entries = read_entries(spark, sf0001)
    correction = entries.where("year(chart_week) = 2015").limit(1).withColumns(
        {"title": F.lit("CORRECTED"), "loaded_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    chart = YearlyTable(spark, scratch_dir + "/chart", latest_per_slot(entries))
    before = years_of(scratch_dir + "/chart")
    merged = chart.merge(correction, merge_latest)
    assert same_rows(rows(merged), rows(latest_per_slot(entries.unionByName(correction))))
    after = years_of(scratch_dir + "/chart")
    assert [year for year in after if after[year] != before[year]] == ["chart_year=2015"]
    assert merged.where("title = 'CORRECTED'").count() == 1


def test_history_and_versions_keep_untouched_years(spark, sf0001, scratch_dir, monkeypatch):
    seen = []
    merge = YearlyTable.merge

    def watched(self, later, combine):
        seen.append(years_of(self._path))
        return merge(self, later, combine)

    monkeypatch.setattr(YearlyTable, "merge", watched)
    history.merged_chart_history(spark, sf0001, scratch_dir + "/a")
    history.chart_slot_versions(spark, sf0001, as_of="2024-01-01", out_dir=scratch_dir + "/b")
    for before, table, first_touched in zip(seen, ("/a/history", "/b/versions"), ("2012", "2023")):
        after = years_of(scratch_dir + table)
        untouched = [y for y in before if y < f"chart_year={first_touched}"]
        assert untouched and all(before[y] == after[y] for y in untouched)
        assert any(before.get(y) != after[y] for y in after)


def test_a_chart_can_start_empty(spark, sf0001, scratch_dir):
    entries = read_entries(spark, sf0001)
    chart = YearlyTable(spark, scratch_dir + "/chart", latest_per_slot(entries.where("false")))
    assert chart.rows().count() == 0
    assert chart.merge(entries.where("false"), merge_latest).count() == 0
    assert chart.merge(entries, merge_latest).count() == latest_per_slot(entries).count()

"""Streaming jobs on small hand-made files: results, and a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hitparade.operators import counts as C
from hitparade.operators import lines as L
from hitparade.operators import reports as R
from hitparade.streaming import jobs
from hitparade.streaming.sources import ENTRIES_SCHEMA, LINES_SCHEMA, entry_stream, line_stream

from helpers import rows, same_rows

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)

# Two deliveries of made-up chart lines, including a header, an empty line,
# a bad flag, a repeated line and a title with tabs and punctuation.
FIRST = [
    "chart,year,week,pos,artist,title,flag",
    "K1,2001,01,1,'ALPHA','LOVE LOVE ME',1",
    "K1,2001,01,2,'BETA','NIGHT TRAIN',0",
    "K1,2001,01,3,'GAMMA','ROCK & ROLL LOVE',x",
    "",
]
SECOND = [
    "K1,2001,02,1,'ALPHA','NIGHT TRAIN',1",
    "K1,2001,02,1,'ALPHA','NIGHT TRAIN',1",
    "K1,2001,02,2,'DELTA','\tLOVE (REMIX)',0",
    "K1,2001,02,3D,'EPS','BROKEN',1",
]


def _lines_df(spark, texts, start_id, arrived):
    data = [(start_id + i, f"feeds/K1/{start_id}.txt", i + 1, v, arrived) for i, v in enumerate(texts)]
    return spark.createDataFrame(data, LINES_SCHEMA)


def _run(query_or_list):
    queries = query_or_list if isinstance(query_or_list, list) else [query_or_list]
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture()
def lines_setup(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    first = _lines_df(spark, FIRST, 1, T0)
    second = _lines_df(spark, SECOND, 100, T0 + dt.timedelta(days=1))
    return landing, first, second, first.unionByName(second)


def _two_runs(landing, first, second, start):
    first.coalesce(1).write.mode("append").parquet(landing)
    _run(start())
    second.coalesce(1).write.mode("append").parquet(landing)
    _run(start())


def test_ingest_is_exactly_once_across_restart(spark, scratch_dir, lines_setup):
    landing, first, second, all_lines = lines_setup
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _two_runs(landing, first, second,
              lambda: jobs.ingest_lines(line_stream(spark, landing, 1), out, ck, available_now=True))
    expected = L.parse_lines(all_lines.select("line_id", "source_file", "value"))
    assert same_rows(rows(jobs.ingested_entries(spark, out)), rows(expected))
    bad = {r.line_id: r.status for r in jobs.quarantined_lines(spark, out).collect()}
    assert bad == {1: "malformed", 4: "bad_flag", 5: "malformed", 103: "malformed"}


def test_running_word_and_artist_counts(spark, scratch_dir, lines_setup):
    landing, first, second, all_lines = lines_setup
    w_out, a_out = os.path.join(scratch_dir, "w"), os.path.join(scratch_dir, "a")
    s_out = os.path.join(scratch_dir, "s")
    ck = os.path.join(scratch_dir, "ck")
    _two_runs(landing, first, second, lambda: [
        jobs.word_counts(line_stream(spark, landing, 1), w_out, ck + "/w", available_now=True),
        jobs.artist_hit_counts(line_stream(spark, landing, 1), a_out, ck + "/a", available_now=True),
        jobs.line_status_counts(line_stream(spark, landing, 1), s_out, ck + "/s", available_now=True),
    ])
    assert same_rows(rows(jobs.current_counts(spark, s_out, ["source_file", "status"], ["n"])),
                     rows(L.line_status_summary(all_lines)))
    entries = L.parse_lines(all_lines.select("line_id", "value"))
    assert same_rows(rows(jobs.current_counts(spark, w_out, ["word"], ["n"])), rows(C.word_counts(entries)))
    assert sorted(rows(jobs.current_counts(spark, a_out, ["artist"], ["n"]))) == [("ALPHA", 3)]


def test_top_words_and_chart_report(spark, scratch_dir, lines_setup):
    landing, first, second, all_lines = lines_setup
    t_out, r_out, q_out = (os.path.join(scratch_dir, x) for x in ("t", "r", "q"))
    ck = os.path.join(scratch_dir, "ck")
    _two_runs(landing, first, second, lambda: [
        jobs.top_words(line_stream(spark, landing, 1), t_out, ck + "/t", k=3, available_now=True),
        *jobs.chart_report(line_stream(spark, landing, 1), r_out, ck + "/r", quarantine=q_out,
                           available_now=True),
    ])
    entries = L.parse_lines(all_lines.select("line_id", "value"))
    assert sorted(rows(jobs.latest_snapshot(spark, t_out))) == sorted(rows(R.top_words(entries, 3)))
    assert same_rows(rows(jobs.report_snapshot(spark, r_out)), rows(R.chart_report(entries)))
    assert spark.read.parquet(q_out).count() == 4


def test_chart_report_reads_nothing_but_its_cached_rows_again(spark, scratch_dir, lines_setup, monkeypatch):
    landing, first, *_ = lines_setup
    first.coalesce(1).write.parquet(landing)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    sources, write = {}, jobs._write_batch

    def noted(df, folder, batch_id):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources[os.path.basename(folder)] = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        write(df, folder, batch_id)

    monkeypatch.setattr(jobs, "_write_batch", noted)
    _run(jobs.chart_report(line_stream(spark, landing), out, ck, available_now=True))
    assert sources["report"] == ["InMemoryRelation"]


def test_weekly_hits_set_late_rows_aside(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    week = dt.date(2020, 1, 4)
    start = dt.datetime(2020, 1, 4)
    batch1 = [
        (1, "T1", week, 1, "A", "X", 1, start + dt.timedelta(days=2)),
        (1, "T1", week, 1, "A", "X", 1, start + dt.timedelta(days=2)),
        (2, "T1", week, 2, "B", "Y", None, start + dt.timedelta(days=56)),
    ]
    batch2 = [
        (3, "T1", week, 3, "C", "Z", 1, start + dt.timedelta(days=56, seconds=1)),
        (4, "T2", week, 1, "D", "W", 0, start + dt.timedelta(days=3)),
    ]
    out, late, ck = (os.path.join(scratch_dir, x) for x in ("out", "late", "ck"))
    for data in (batch1, batch2):
        spark.createDataFrame(data, ENTRIES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        _run(jobs.weekly_hits(entry_stream(spark, landing, 1), out, late, ck, available_now=True))
    got = sorted(rows(jobs.current_counts(spark, out, ["chart_code", "chart_week"], ["n_entries", "n_hits"])))
    assert got == [("T1", week, 3, 2), ("T2", week, 1, 0)]
    assert [r.entry_id for r in spark.read.parquet(late).collect()] == [3]


def test_counts_are_written_whole_now_and_then(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "ALL_COUNTS_EVERY", 2)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    for number, artist in enumerate(["ALPHA", "BETA", "ALPHA", "GAMMA"]):
        line = _lines_df(spark, [f"K1,2001,0{number},1,'{artist}','NIGHT TRAIN',1"], number, T0)
        line.coalesce(1).write.mode("append").parquet(landing)
        _run(jobs.artist_hit_counts(line_stream(spark, landing, 1), out, ck, available_now=True))
        whole = f"{out}/batch_id={number}"
        if number and number % 2 == 0 and os.path.exists(whole):
            assert sorted(rows(spark.read.parquet(whole))) == [("ALPHA", 2), ("BETA", 1)]
    counts = jobs.current_counts(spark, out, ["artist"], ["n"])
    assert sorted(rows(counts)) == [("ALPHA", 2), ("BETA", 1), ("GAMMA", 1)]
    assert not any("batch_id=1" in name for name in counts.inputFiles())


def test_new_keys_are_told_by_batch_and_not_by_order_of_time(spark):
    # first_hits, last_hits and now, in a made-up order of batches 5, 9 and then 2: the clock was set back.
    state = spark.createDataFrame(
        [("first hit now", 2, 2, 2), ("hit before, and now", 2, 9, 2), ("hit before only", 5, 5, 2), ("never", None, None, 2)],
        "key string, first_hits int, last_hits int, now int")
    assert rows(state.where(jobs._first_counted("hits")).select("key")) == [("first hit now",)]

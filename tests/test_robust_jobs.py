"""Whole jobs on empty tables, text files, long chains of artists and failing batches."""

from __future__ import annotations

import pytest

from helpers import entries_df, rows
from hitparade.operators import components, graph
from hitparade.operators import entries as E
from hitparade.operators.counts import artist_hit_counts, custom_stop_word_counts
from hitparade.plans import batch
from hitparade.streaming import jobs
from hitparade.streaming.sources import line_stream

LINE_SCHEMA = "line_id long, source_file string, line_no int, value string, arrived_at timestamp"


def test_a_long_chain_of_artists_is_one_family(spark, monkeypatch):
    n, rounds = 600, []
    star = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda edges: rounds.append(1) or star(edges))
    order = [(i * 7919) % n for i in range(n)]
    links = [(f"a{order[i + d]:04}", f"t{i}", 0) for i in range(n - 1) for d in (0, 1)]
    got = components.artist_components(entries_df(spark, [*links, ("alone", None, 1)])).collect()
    assert {(r["component"], r["size"]) for r in got} == {("a0000", n), ("alone", 1)} and len(got) == n + 1
    assert len(rounds) <= 14


@pytest.fixture()
def no_lines(spark, scratch_dir) -> str:
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(scratch_dir + "/t/chart_lines.parquet")
    return scratch_dir + "/t"


def test_empty_lines_give_empty_reports(spark, no_lines):
    assert batch.chart_report_from_lines(spark, no_lines).count() == 0
    assert batch.word_list_from_lines(spark, no_lines).count() == 0


def test_text_files_with_each_policy(spark, scratch_dir):
    import os
    folder = scratch_dir + "/files"
    os.makedirs(folder)
    # Made-up chart lines, the third one broken.
    with open(folder + "/a.txt", "w") as f:
        f.write("c,2001,1,1,'ANN','BLUE MOON',1\r\nc,2001,1,2,'BOB','BLUE SKY',0\nno entry\n")
    got = {tuple(r) for r in batch.chart_report_from_text_files(spark, folder, out_dir=scratch_dir + "/o").collect()}
    assert ("R1", 1, "BLUE", 2, None) in got or any(r[2] == "BLUE" and r[3] == 2 for r in got)
    bad = spark.read.parquet(scratch_dir + "/o/quarantine").collect()
    assert [(os.path.basename(r["source_file"]), r["value"], r["status"]) for r in bad] == [("a.txt", "no entry", "malformed")]
    kept = batch.chart_report_from_text_files(spark, folder, on_malformed="keep").collect()
    assert any(r["key"] == "Failure: " for r in kept)
    with pytest.raises(batch.BadLineError, match="a.txt status=malformed value=no entry"):
        batch.chart_report_from_text_files(spark, folder, on_malformed="fail")


def test_hit_filters_reach_the_scan(spark, sf0001):
    entries = spark.read.parquet(sf0001 + "/chart_entries.parquet")
    for df in (E.filter_hits(entries), artist_hit_counts(entries)):
        assert "EqualTo(flag,1)" in df._jdf.queryExecution().toString()


def test_words_as_whole_tokens(spark):
    titles = ["LOVE ME", "ALL, MY LOVE!", "LOVELY", " LOVE", "LO-VE", "GLOVE LOVE  ", "", None, "LOVE\tME", "A  B"]
    entries = entries_df(spark, [("x", t, 1) for t in titles])
    assert {r["entry_id"] for r in E.entries_with_word(entries, "LOVE").collect()} == {1, 2, 4, 5, 6}
    assert {r["entry_id"] for r in E.entries_with_word(entries, "").collect()} == {7, 10}


def test_custom_stop_words(spark):
    entries = entries_df(spark, [("x", "THE SUN THE SEA", 1), ("y", "SUN", None), ("z", None, 0)])
    stop = spark.createDataFrame([("THE",), ("THE",), (None,), ("sea",)], "word string")
    assert sorted(rows(custom_stop_word_counts(entries, stop))) == [("SEA", 1), ("SUN", 2)]


def test_a_batch_that_fails_halfway_is_repeated_once(spark, scratch_dir, monkeypatch):
    # Made-up chart lines, one of them broken.
    lines = [(i, "f.txt", i, f"c,2001,1,{i},'ANN','SONG {i}',1" if i else "broken", None) for i in range(5)]
    landing, out, state = (f"{scratch_dir}/{x}" for x in ("landing", "out", "state"))
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(landing)
    write, failed = jobs._write_batch, []

    def flaky(df, folder, batch_id):
        if folder.endswith("quarantine") and not failed:
            failed.append(batch_id)
            raise OSError("disk gone")
        write(df, folder, batch_id)

    monkeypatch.setattr(jobs, "_write_batch", flaky)
    with pytest.raises(Exception, match="disk gone"):
        jobs.ingest_lines(line_stream(spark, landing, 100), out, state, available_now=True).awaitTermination()
    jobs.ingest_lines(line_stream(spark, landing, 100), out, state, available_now=True).awaitTermination()
    assert sorted(r["line_id"] for r in jobs.ingested_entries(spark, out).collect()) == [1, 2, 3, 4]
    assert rows(jobs.quarantined_lines(spark, out)) == [(0, "broken", "malformed")]

"""Laws the reports obey whatever the data: layout, doubling and sums."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hitparade.operators import counts as C
from hitparade.operators import reports as R
from hitparade.sources.tables import read_entries

from helpers import rows, same_rows


@pytest.fixture(scope="module")
def entries(spark, sf0001):
    return read_entries(spark, sf0001)


def test_results_survive_repartitioning(entries):
    a = rows(R.chart_report(entries))
    b = rows(R.chart_report(entries.repartition(13, "title")))
    assert same_rows(a, b)


def test_doubling_keeps_rates_and_doubles_ratios(entries):
    single = {(r[0], r[1]): r for r in rows(R.chart_report(entries))}
    double = {(r[0], r[1]): r for r in rows(R.chart_report(entries.unionByName(entries)))}
    assert single.keys() == double.keys()
    for key, r in single.items():
        d = double[key]
        assert d[2] == r[2] and d[3] == 2 * r[3]
        if key[0] == "R4":
            assert d[4] == pytest.approx(r[4]) if r[4] is not None else d[4] is None
        if key[0] in ("R5", "R6", "R7") and r[4] is not None:
            assert d[4] == pytest.approx(2 * r[4])


def test_artist_counts_sum_to_rows(entries):
    total = entries.where(F.col("artist").isNotNull()).count()
    assert C.artist_counts(entries).agg(F.sum("n")).collect()[0][0] == total


def test_hits_never_exceed_entries(entries):
    from hitparade.operators.membership import word_hit_rate_all
    bad = word_hit_rate_all(entries).where(F.col("n_hits") > F.col("n_entries")).count()
    assert bad == 0


def test_rank_all_numbers_without_gaps(spark):
    from hitparade.operators.ranking import rank_all
    counts = spark.createDataFrame(
        [(f"w{i:04d}", i % 7) for i in range(500)], "word string, n long")
    ranked = sorted(rows(rank_all(counts, "word", partitions=5)), key=lambda r: r[2])
    assert [r[2] for r in ranked] == list(range(1, 501))
    expected = sorted([(f"w{i:04d}", i % 7) for i in range(500)], key=lambda r: (-r[1], r[0]))
    assert [(r[0], r[1]) for r in ranked] == expected


def test_groups_are_ranked_across_partitions_in_one_exchange(spark):
    from hitparade.operators.ranking import rank_all_per_group

    # The large group spreads over many partitions, the small ones share theirs.
    counts = [("b", f"w{i}", i % 5) for i in range(3000)] + [(g, f"w{i}", i % 3) for g in "acde" for i in range(g == "d" or 7)]
    ranked = rank_all_per_group(spark.createDataFrame(counts, "file string, word string, n long"), "file", "word")
    expected = set()
    for g in "abcde":
        group = sorted((c for c in counts if c[0] == g), key=lambda c: (-c[2], c[1]))
        expected |= {(*c, rank) for rank, c in enumerate(group, 1)}
    assert {tuple(r) for r in ranked.collect()} == expected and ranked.count() == len(counts)
    assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()

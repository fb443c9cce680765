"""Chart runs: stretches of consecutive chart weeks a song stays on a chart.

Rows are first reduced to one row per (chart, artist, title, week) by a hash
aggregate, so copies, corrections and a song's several positions in one week
count once. A week's number minus its row number within the song is constant
along consecutive weeks (the gaps-and-islands method), which turns every run
into one group of a second aggregate. The window is partitioned by song, whose
size is bounded by the number of chart weeks, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SONG = ["chart_code", "artist", "title"]


def chart_runs(entries: DataFrame, keys: list[str] = SONG) -> DataFrame:
    """chart_code, artist, title, first_week, last_week, weeks for every run.

    Weeks are numbered as whole weeks since Saturday 1970-01-03. A run is a
    maximal stretch of consecutive week numbers in which the song (artist and
    title as exact text, both non-null) has at least one entry on the chart;
    ``weeks`` counts its week numbers. ``keys`` can name another grouping,
    such as (chart_code, artist).
    """
    week_no = F.floor(F.datediff("chart_week", F.lit("1970-01-03").cast("date")) / 7)
    present = F.col("chart_week").isNotNull()
    for key in keys:
        if key != "chart_code":
            present = present & F.col(key).isNotNull()
    weeks = (
        entries.where(present)
        .groupBy(*keys, week_no.alias("week_no"))
        .agg(F.min("chart_week").alias("first"), F.max("chart_week").alias("last"))
    )
    order = Window.partitionBy(*keys).orderBy("week_no")
    islands = weeks.withColumn("island", F.col("week_no") - F.row_number().over(order))
    return islands.groupBy(*keys, "island").agg(
        F.min("first").alias("first_week"),
        F.max("last").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
    ).drop("island")


def artist_number_one_runs(entries: DataFrame) -> DataFrame:
    """chart_code, artist, hit_weeks, longest_run: for every artist with a hit,
    the chart weeks in which it had at least one hit and the longest stretch of
    consecutive such weeks, per chart."""
    hits = entries.where(F.col("flag") == 1)
    runs = chart_runs(hits, ["chart_code", "artist"])
    return runs.groupBy("chart_code", "artist").agg(
        F.sum("weeks").cast("bigint").alias("hit_weeks"),
        F.max("weeks").alias("longest_run"),
    )

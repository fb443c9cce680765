"""How long songs stay on their charts: exit estimates and quantile summaries.

A song is an exact artist and title on one chart. Its weeks are the different
chart weeks in which it charted, wherever gaps lie between them. ``chart`` has
one row per slot; rows without an artist or title belong to no song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of the quantile summaries: their rank error is about 0.2 % at any number of songs.
SKETCH_SIZE = 2000
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def song_weeks(chart: DataFrame) -> DataFrame:
    """chart_code, artist, title, weeks and last_week of every song."""
    return (
        chart.where("artist is not null and title is not null").groupBy("chart_code", "artist", "title")
        .agg(F.count_distinct("chart_week").alias("weeks"), F.max("chart_week").alias("last_week"))
    )


def exit_estimate(chart: DataFrame) -> DataFrame:
    """The chance to stay on a chart beyond any number of weeks (the product-limit estimate).

    Songs in a chart's latest week are still charting: they count among those
    at risk up to the weeks they have, but not as exits. One row per chart_code
    and number of weeks after which a song left: weeks, at_risk, n_exits and
    survival.
    """
    latest = chart.groupBy("chart_code").agg(F.max("chart_week").alias("latest"))
    durations = (
        song_weeks(chart).join(latest, "chart_code").groupBy("chart_code", "weeks")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_week") < F.col("latest")).alias("n_exits"))
    )
    # From here on there is a row per chart and number of weeks.
    by_weeks = Window.partitionBy("chart_code").orderBy("weeks")
    at_risk = F.sum("n").over(by_weeks.rowsBetween(0, Window.unboundedFollowing))
    stayed = F.product(1 - F.col("n_exits") / F.col("at_risk")).over(by_weeks)
    return (
        durations.withColumn("at_risk", at_risk).withColumn("survival", stayed).where("n_exits > 0")
        .select("chart_code", "weeks", "at_risk", "n_exits", "survival")
    )


def weeks_summaries(chart: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """chart_code and summary: a small sketch of the weeks of each chart's songs, which can be merged."""
    return song_weeks(chart).groupBy("chart_code").agg(F.kll_sketch_agg_bigint("weeks", F.lit(size)).alias("summary"))


def weeks_quantiles(summaries: DataFrame, quantiles=QUANTILES, size: int = SKETCH_SIZE) -> DataFrame:
    """chart_code, p and weeks for every chart, and with a null chart_code for all charts together.

    Only the summaries are read. Without any there are no rows.
    """
    together = summaries.agg(F.kll_merge_agg_bigint("summary", F.lit(size)).alias("summary"), F.count(F.lit(1)).alias("n"))
    every = summaries.select("chart_code", "summary").unionByName(
        together.where("n > 0").select(F.lit(None).cast("string").alias("chart_code"), "summary"))
    ranks = F.array(*map(F.lit, quantiles))
    answers = F.arrays_zip(ranks.alias("p"), F.kll_sketch_get_quantile_bigint("summary", ranks).alias("weeks"))
    return every.select("chart_code", F.explode(answers).alias("a")).select("chart_code", "a.*")

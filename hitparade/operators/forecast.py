"""Each song's expected position next week, from its own history.

A song is taken to have a level that drifts a little from week to week, and its
position to scatter around it. How much it drifts and scatters is learnt from all
songs of earlier years: positions far apart in time differ by more than neighbours do,
and the difference that is left at no distance is scatter. With that known, a Kalman
filter tells how far each new position should move the estimate of the level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_FROM = dt.date(2021, 1, 1)
SONG = ["chart_code", "artist", "title"]
#: Each position is compared with so many later ones of its song.
_PARTNERS = 6


class LevelModel(NamedTuple):
    """Where songs start, how much that varies, and the variances of scatter and of a week's drift."""

    start: float = 20.0
    spread: float = 1e6
    scatter: float = 1.0
    drift: float = 0.0


def weekly_positions(chart: DataFrame) -> DataFrame:
    """chart_code, artist, title, chart_week and position: the best one of each song and week."""
    return (
        chart.where("artist is not null and title is not null").groupBy(*SONG, "chart_week")
        .agg(F.min("position").alias("position"))
    )


def fit_levels(positions: DataFrame) -> LevelModel:
    """Learn the model from weekly positions; without pairs of one song the defaults stay."""
    weeks = Window.partitionBy(*SONG).orderBy("chart_week")
    later = [F.struct(*[F.lead(c, i).over(weeks).alias(c) for c in ("chart_week", "position")]) for i in range(1, _PARTNERS + 1)]
    pairs = positions.select("chart_week", "position", F.array(*later).alias("later")).select(
        "chart_week", "position", F.explode("later").alias("l")).where("l.position is not null")
    apart = F.datediff("l.chart_week", "chart_week") / 7
    half_square = F.pow(F.col("l.position") - F.col("position"), 2) / 2
    of_pairs = pairs.agg(F.regr_slope(half_square, apart), F.regr_intercept(half_square, apart), F.avg(half_square)).first()
    start, variance = positions.agg(F.avg("position"), F.var_pop("position")).first()
    slope, intercept, mean = of_pairs
    if mean is None:
        return LevelModel()
    if slope is None or slope < 0 or intercept < 0:
        slope, intercept = 0.0, mean
    scatter = max(intercept, 1e-3)
    # Half a squared difference grows by half of the drift each week.
    return LevelModel(start, max(variance - scatter, 1e-3), scatter, 2 * slope)


def filtered_levels(days: list[int], positions: list[int], model: LevelModel) -> list[float]:
    """The estimate of a song's level after each of its positions, given in order of time."""
    level, spread, found = model.start, model.spread, []
    for i, position in enumerate(positions):
        if i:
            spread += model.drift * (days[i] - days[i - 1]) / 7
        gain = spread / (spread + model.scatter)
        level += gain * (position - level)
        spread *= 1 - gain
        found.append(level)
    return found


def next_week_positions(chart: DataFrame, since: dt.date = FORECAST_FROM) -> DataFrame:
    """chart_code, chart_week, artist, title and forecast for every song and week from ``since`` on.

    The model is learnt from the weeks before ``since``; a forecast uses only
    positions up to its own week, so later weeks never change it.
    """
    positions = weekly_positions(chart)
    model = fit_levels(positions.where(F.col("chart_week") < F.lit(since)))
    # A song has one entry per week at most.
    histories = positions.groupBy(*SONG).agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("chart_week").alias("day"), "position"))).alias("h"))
    recent = histories.where(F.array_max("h")["day"] >= F.unix_date(F.lit(since))).select(
        *SONG, F.col("h.day").alias("days"), F.col("h.position").alias("positions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = [filtered_levels(d.tolist(), p.tolist(), model) for d, p in zip(batch["days"], batch["positions"])]
            yield batch.drop(columns="positions").assign(forecasts=levels)

    text = "chart_code string, artist string, title string"
    return (
        recent.mapInPandas(run, f"{text}, days array<int>, forecasts array<double>")
        .select(*SONG, F.explode(F.arrays_zip("days", "forecasts")).alias("f"))
        .select("chart_code", F.date_from_unix_date("f.days").alias("chart_week"), "artist", "title",
                F.col("f.forecasts").alias("forecast"))
        .where(F.col("chart_week") >= F.lit(since))
    )

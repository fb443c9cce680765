"""Periods in which a title word was in fashion.

Every week is labelled usual or burst for each word. In a burst the word is
expected at twice its overall rate, and starting one has a price, so that a
lucky week is no fashion. The labels with the least total cost are found by a
two-state dynamic program over the word's weeks.

A burst begins and ends with a week that has the word, so the program steps from
one such week to the next; what lies between costs the same for each row in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, is_stop_word, member_words

#: Gains that differ by less count as equal.
_TOLERANCE = 1e-9


def label_bursts(held: list[int], rows: list[int], before: list[int], weeks: list[int], share: float,
                 price: float) -> list[tuple[int, int, int, float]]:
    """The bursts of one word: places of their first and last week in the lists, rows with the word, weight.

    Each list has a value per week with the word: its rows that have the word,
    all its rows, the rows in all weeks before it, and its number among all weeks.
    """
    hit, miss = math.log(2), math.log1p(-2 * share) - math.log1p(-share)
    # Best (gain, minus burst weeks) of all labellings up to here, and of those that end in a burst.
    best, burst = (0.0, 0), (-math.inf, 0)
    opened, closed = [], []  # per week: whether a burst that holds it began here; whether the best one ends here
    for i in range(len(held)):
        gain = held[i] * hit + (rows[i] - held[i]) * miss
        start = (best[0] - price + gain, best[1] - 1)
        gap = (before[i] - before[i - 1] - rows[i - 1]) * miss if i else 0.0
        longer = (burst[0] + gap + gain, burst[1] - (weeks[i] - weeks[i - 1] if i else 0))
        begins = _better(start, longer)
        burst = start if begins else longer
        ends = _better(burst, best)
        best = burst if ends else best
        opened.append(begins)
        closed.append(ends)
    found, i = [], len(held) - 1
    while i >= 0:
        if not closed[i]:
            i -= 1
            continue
        last = i
        while not opened[i]:
            i -= 1
        total = sum(held[i : last + 1])
        every = before[last] + rows[last] - before[i]
        found.append((i, last, total, total * hit + (every - total) * miss))
        i -= 1
    return found[::-1]


def _better(a: tuple[float, int], b: tuple[float, int]) -> bool:
    return a[0] > b[0] + _TOLERANCE or (a[0] > b[0] - _TOLERANCE and a[1] > b[1])


def word_bursts(chart: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """word, first_week, last_week, n_rows and weight of every burst.

    ``chart`` has chart_week and title; rows without a title don't count.
    ``n_rows`` are the rows with the word during the burst, ``weight`` is how much
    better a doubled rate explains them. Words in half of all rows or more
    have no bursts, nor have stop words.
    """
    titled = chart.where("title is not null").select("chart_week", "title")
    # One row per week of chart history; the window over all of them is small.
    order = Window.orderBy("chart_week")
    weeks = titled.groupBy("chart_week").agg(F.count(F.lit(1)).alias("rows")).select(
        "chart_week", "rows", F.row_number().over(order).alias("week"),
        (F.sum("rows").over(order) - F.col("rows")).alias("before"))
    totals = weeks.agg(F.sum("rows").alias("all_rows"), F.count(F.lit(1)).alias("all_weeks"))
    held = (
        titled.select("chart_week", F.explode(F.array_distinct(member_words("title"))).alias("word"))
        .where(~is_stop_word("word", stop_words)).groupBy("word", "chart_week").agg(F.count(F.lit(1)).alias("held"))
    )
    # A word has at most one entry per week.
    words = (
        held.join(F.broadcast(weeks), "chart_week").groupBy("word")
        .agg(F.sort_array(F.collect_list(F.struct("week", "chart_week", "held", "rows", "before"))).alias("w"))
        .join(F.broadcast(totals))
        .withColumn("share", F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w["held"]) / F.col("all_rows"))
        .where("share < 0.5")
        .select("word", "share", F.log("all_weeks").alias("price"),
                *[F.col(f"w.{c}").alias(c) for c in ("week", "chart_week", "held", "rows", "before")])
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (row.word, row.chart_week[first], row.chart_week[last], n, weight)
                for row in batch.itertuples()
                for first, last, n, weight in label_bursts(
                    *(getattr(row, c).tolist() for c in ("held", "rows", "before", "week")), row.share, row.price)
            ]
            yield pd.DataFrame(found, columns=["word", "first_week", "last_week", "n_rows", "weight"])

    return words.mapInPandas(run, "word string, first_week date, last_week date, n_rows long, weight double")

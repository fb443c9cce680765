"""The chart over time: one history from two feeds, slot versions and weekly movement.

A *slot* is (chart_code, chart_week, position). Delivered lines name their slot
in the text before the artist; typed entries have it in columns. All functions
take and return DataFrames, and each moves its rows between executors once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.grammar import OK
from hitparade.operators.lines import tag_lines
from hitparade.operators.slots import SLOT

#: Chart code, ISO year, ISO week and position, as the text before the first quote.
PLACE_PATTERN = r"\A\uFEFF?\s*+([^,]+),(\d{4}),(\d\d),(\d\d?)[A-Z]*,\s*\z"
DELIVERY = [*SLOT, "artist", "title", "flag", "delivered_at", "source", "delivery_id"]
LINES, ENTRIES = "lines", "entries"


def with_slots(lines: DataFrame) -> DataFrame:
    """Tagged lines with the slot that their text names; ``chart_week`` is null if a line has none.

    A line has a slot if it parses and names a week that its ISO year has; the
    chart week is that week's Saturday.
    """
    tagged = tag_lines(lines)
    place = F.when(F.col("status") == OK, F.substring_index("raw", "'", 1))
    parts = [F.regexp_extract("place", PLACE_PATTERN, i) for i in range(1, 5)]
    placed = tagged.withColumn("place", place).select(
        "*", parts[0].alias("chart_code"),
        *[F.nullif(p, F.lit("")).cast("int").alias(n) for p, n in zip(parts[1:], ("year", "week", "position"))],
    )
    # January 4 is always in week 1.
    fourth = F.make_date("year", F.lit(1), F.lit(4))
    saturday = F.date_add(fourth, (F.col("week") - 1) * 7 + 5 - F.weekday(fourth))
    exists = (F.weekofyear("saturday") == F.col("week")) & (F.extract(F.lit("YEAROFWEEK"), "saturday") == F.col("year"))
    return placed.withColumn("saturday", saturday).select(
        *tagged.columns, "chart_code", F.when(exists, F.col("saturday")).alias("chart_week"), "position"
    )


def place_lines(lines: DataFrame) -> DataFrame:
    """Lines with line_id, value and arrived_at as deliveries, with their slots and ``value``."""
    return with_slots(lines.select("line_id", "arrived_at", "value")).select(
        *SLOT, "artist", "title", "flag", F.col("arrived_at").alias("delivered_at"), F.lit(LINES).alias("source"),
        F.col("line_id").alias("delivery_id"), F.col("raw").alias("value"),
    )


def entry_deliveries(entries: DataFrame) -> DataFrame:
    """Typed entries as deliveries."""
    return entries.select(
        *SLOT, "artist", "title", "flag", F.col("loaded_at").alias("delivered_at"),
        F.lit(ENTRIES).alias("source"), F.col("entry_id").alias("delivery_id"),
    )


def latest_delivery(deliveries: DataFrame) -> DataFrame:
    """One row per slot: its latest delivery.

    At the same time typed entries win over lines, then the larger id. Merging
    more deliveries is this function over its earlier result and the new rows.
    """
    order = ["delivered_at", "is_entry", "delivery_id", "artist", "title", "flag", "source"]
    return (
        deliveries.withColumn("is_entry", F.col("source") == ENTRIES)
        .groupBy(*SLOT).agg(F.max(F.struct(*order)).alias("last"))
        .select(*SLOT, *[F.col(f"last.{c}").alias(c) for c in DELIVERY if c not in SLOT])
    )


def slot_versions(entries: DataFrame) -> DataFrame:
    """Every delivered version of each slot with the time from which and up to which it was valid.

    Exact copies count once. Versions are numbered by load time, then entry_id;
    the last one has no ``valid_to``.
    """
    order = Window.partitionBy(*SLOT).orderBy("loaded_at", "entry_id")
    return (
        entries.select(*SLOT, "entry_id", "artist", "title", "flag", "loaded_at").distinct()
        .select(*SLOT, F.row_number().over(order).alias("version"), "entry_id", "artist", "title", "flag",
                F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"))
    )


def merge_versions(versions: DataFrame, later: DataFrame) -> DataFrame:
    """Add loads to a table of versions; the order in which loads come doesn't matter."""
    known = versions.withColumnRenamed("valid_from", "loaded_at").drop("version", "valid_to")
    return slot_versions(known.unionByName(later.select(*known.columns)))


def weekly_movement(chart: DataFrame) -> DataFrame:
    """Each row of a chart with its song's position a week before, peak, weeks on chart and movement.

    ``chart`` has one row per slot. A song is an exact artist and title on one
    chart; rows without an artist or title keep nulls in the four columns. Only
    this week and earlier ones count, so a published week never changes.
    """
    # Rows that belong to no song are spread by their slot instead of meeting in one task.
    is_song = F.col("artist").isNotNull() & F.col("title").isNotNull()
    apart = F.when(~is_song, F.xxhash64(*SLOT))
    weeks = Window.partitionBy("chart_code", "artist", "title", "apart").orderBy("day")
    so_far = weeks.rangeBetween(Window.unboundedPreceding, 0)
    history = chart.select(*SLOT, "artist", "title", F.unix_date("chart_week").alias("day"), apart.alias("apart")).select(
        *SLOT, "artist", "title",
        F.min("position").over(weeks.rangeBetween(-7, -7)).alias("last_week"),
        F.min("position").over(so_far).alias("peak"),
        F.dense_rank().over(weeks).cast("bigint").alias("weeks_on_chart"),
    )
    movement = (
        F.when(F.col("weeks_on_chart") == 1, "new")
        .when(F.col("last_week").isNull(), "re-entry")
        .when(F.col("position") < F.col("last_week"), "up")
        .when(F.col("position") > F.col("last_week"), "down")
        .otherwise("same")
    )
    values = {"last_week": F.col("last_week"), "peak": F.col("peak"), "weeks_on_chart": F.col("weeks_on_chart"),
              "movement": movement}
    return history.select(*SLOT, "artist", "title", *[F.when(is_song, v).alias(n) for n, v in values.items()])

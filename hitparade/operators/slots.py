"""Chart slots: the current chart and data-quality rules on typed entries.

A *slot* is (chart_code, chart_week, position). Several delivered rows may
fill one slot: exact copies (same entry_id, every column equal) and later
corrections (a new entry_id with a later loaded_at). A slot's *kept* row is
its row with the latest loaded_at, ties broken by the largest entry_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT = ["chart_code", "chart_week", "position"]
LATE_AFTER_DAYS = 56

QUALITY_RULES = (
    "null_artist", "null_title", "null_flag", "bad_flag",
    "padded_artist", "repeated_row", "superseded", "late_load",
)


def latest_per_slot(rows: DataFrame) -> DataFrame:
    """One row per slot: its kept row, every column unchanged.

    A hash aggregate keeps the maximum of (loaded_at, entry_id, row) per slot,
    so copies and older versions are dropped inside each input partition
    before the shuffle, and a slot never needs its rows sorted. Nulls in the
    other columns are kept. Applying it to (previous output + new rows) gives
    the same table as applying it to all rows at once.
    """
    others = [c for c in rows.columns if c not in SLOT and c not in ("loaded_at", "entry_id")]
    order_key = F.struct("loaded_at", "entry_id", *others)
    kept = rows.groupBy(*SLOT).agg(F.max(order_key).alias("kept"))
    return kept.select(*[
        F.col(c) if c in SLOT else F.col("kept." + c).alias(c) for c in rows.columns
    ])


def merge_latest(current: DataFrame, later: DataFrame) -> DataFrame:
    """Upsert ``later`` rows into a current chart; the newest version wins."""
    return latest_per_slot(current.unionByName(later.select(*current.columns)))


def is_late(chart_week="chart_week", loaded_at="loaded_at"):
    """A row is late when it loaded more than 56 days after midnight at the
    start of its chart week, compared as wall-clock values."""
    start = F.col(chart_week).cast("timestamp_ntz")
    return F.col(loaded_at) > start + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))


def quality_check(entries: DataFrame) -> DataFrame:
    """rule, n: rows breaking each of the eight data rules (all always present).

    Copies share their entry_id, so collapsing rows to (slot, entry_id) in a
    partial aggregate counts copies and versions without shuffling whole
    rows: repeated_row = rows - distinct rows and superseded = distinct rows -
    slots.
    """
    flag = F.col("flag")
    artist = F.col("artist")
    per_row = entries.select(
        *SLOT, "entry_id",
        artist.isNull().cast("long").alias("null_artist"),
        F.col("title").isNull().cast("long").alias("null_title"),
        flag.isNull().cast("long").alias("null_flag"),
        (flag.isNotNull() & ~flag.isin(0, 1)).cast("long").alias("bad_flag"),
        F.coalesce(artist.startswith(" ") | artist.endswith(" "), F.lit(False)).cast("long").alias("padded_artist"),
        F.coalesce(is_late(), F.lit(False)).cast("long").alias("late_load"),
    )
    summed = ["null_artist", "null_title", "null_flag", "bad_flag", "padded_artist", "late_load"]
    versions = per_row.groupBy(*SLOT, "entry_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.sum(c).alias(c) for c in summed]
    )
    totals = versions.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(*SLOT).alias("slots"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed],
    )
    wide = totals.select(
        *[F.col(c).cast("bigint").alias(c) for c in summed],
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_row"),
        (F.col("distinct_rows") - F.col("slots")).cast("bigint").alias("superseded"),
    )
    return wide.unpivot([], list(QUALITY_RULES), "rule", "n")

"""Typed chart entries as text lines that the line parser reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.operators.history import with_slots


def chart_lines_of(chart: DataFrame) -> DataFrame:
    """Every entry with its ``value``, the line for it, and ``source_file``.

    ``value`` is null if no line can carry the entry: a line must have no break
    and give back the same slot, artist, title and flag when it is parsed.
    Apostrophes end a field, so they are written as ``*``.
    """
    artist, title = (F.replace(F.col(c), F.lit("'"), F.lit("*")) for c in ("artist", "title"))
    year, week = F.extract(F.lit("YEAROFWEEK"), "chart_week"), F.weekofyear("chart_week")
    dated = F.format_string("%04d,%02d", year, week)
    # A null field makes the whole line null.
    line = F.concat("chart_code", F.lit(","), dated, F.lit(","), F.col("position").cast("string"), F.lit(",'"), artist,
                    F.lit("','"), title, F.lit("',"), F.col("flag").cast("string"))
    entry = F.struct("*", artist.alias("written_artist"), title.alias("written_title"))
    parsed = with_slots(chart.select(entry.alias("entry"), line.alias("value")))
    written = {"chart_code": "chart_code", "chart_week": "chart_week", "position": "position",
               "artist": "written_artist", "title": "written_title", "flag": "flag"}
    same = ~F.col("raw").rlike(r"[\n\r]")
    for column, source in written.items():
        same = same & (F.col(column) == F.col(f"entry.{source}"))
    folder = F.concat(F.lit("feeds/"), "entry.chart_code", F.format_string("/%04d/%04d-W%02d.txt", *[
        F.extract(F.lit("YEAROFWEEK"), "entry.chart_week")] * 2, F.weekofyear("entry.chart_week")))
    return parsed.select(
        *[F.col(f"entry.{c}").alias(c) for c in chart.columns], folder.alias("source_file"),
        F.when(F.coalesce(same, F.lit(False)), F.col("raw")).alias("value"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no and value: the lines of each file in the order of their positions."""
    order = Window.partitionBy("source_file").orderBy("position")
    return lines.select("source_file", F.row_number().over(order).alias("line_no"), "value")

"""Readers for the chart tables stored as Parquet.

Each reader selects only the columns its callers use, so Spark's Parquet
scan reads just those column chunks, and filters written after the read are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTRY_COLUMNS = [
    "entry_id", "chart_code", "chart_week", "position",
    "artist", "title", "flag", "loaded_at",
]
LINE_COLUMNS = ["line_id", "source_file", "line_no", "value", "arrived_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed chart entries: entry_id, chart slot, artist, title, flag, loaded_at."""
    return read_table(spark, data_dir, "chart_entries").select(*ENTRY_COLUMNS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered chart lines with their file, line number and arrival time."""
    return read_table(spark, data_dir, "chart_lines").select(*LINE_COLUMNS)


def read_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words an analyst asks about (column ``word``)."""
    return read_table(spark, data_dir, "watch_terms").select("term_id", "word")


def read_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stop-word list kept as a table (column ``word``)."""
    return read_table(spark, data_dir, "stop_terms").select("word")

"""Streaming sources: chart lines and typed entries as files land in a folder.

Files are read in the order they land (by modification time); a cap on the
files per micro-batch keeps batches small when a backlog is waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = (
    "line_id BIGINT, source_file STRING, line_no INT, value STRING, arrived_at TIMESTAMP_NTZ"
)
ENTRIES_SCHEMA = (
    "entry_id BIGINT, chart_code STRING, chart_week DATE, position INT, artist STRING, "
    "title STRING, flag INT, loaded_at TIMESTAMP_NTZ"
)


def _stream(spark: SparkSession, landing: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Chart lines from Parquet files landing in ``landing``."""
    return _stream(spark, landing, LINES_SCHEMA, max_files)


def text_line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw delivered chart files landing in ``landing`` as plain text: one row
    per line with its ``source_file`` and ``value``. The counting and report
    jobs need nothing else; ingestion with line ids needs :func:`line_stream`."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(landing).select(
        F.col("_metadata.file_path").alias("source_file"), "value")


def entry_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Typed chart entries from Parquet files landing in ``landing``."""
    return _stream(spark, landing, ENTRIES_SCHEMA, max_files)

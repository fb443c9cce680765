"""Chart tables kept by year, so that a merge writes only the years it touches.

The table is an ordinary Parquet folder partitioned by year. A merge reads the
years of the later rows, combines both and puts the result in their place with
Spark's dynamic partition overwrite; the files of all other years stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

YEAR = "chart_year"


class YearlyTable:
    """A table of rows with a ``chart_week``, made and merged into by one run.

    A folder that exists already is an error, so that a merge never replaces
    files of another run.
    """

    def __init__(self, spark: SparkSession, path: str, rows: DataFrame):
        self._spark, self._path, self._schema = spark, path, rows.schema
        self._write(rows, "errorifexists")

    def read(self) -> DataFrame:
        stored = StructType([*self._schema.fields]).add(YEAR, IntegerType())
        return self._spark.read.schema(stored).parquet(self._path)

    def rows(self) -> DataFrame:
        """The whole table."""
        return self.read().select(*self._schema.names)

    def merge(self, later: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Put ``combine(rows so far, later)`` in place of the years of ``later``; returns the whole table."""
        # One row per year of chart history.
        touched = [r[0] for r in later.select(F.year("chart_week")).distinct().collect()]
        so_far = self.read().where(F.col(YEAR).isin(touched)).select(*self._schema.names)
        self._write(combine(so_far, later).select(*self._schema.names), "overwrite")
        return self.rows()

    def _write(self, rows: DataFrame, mode: str) -> None:
        # Few files a year, and several for a year that is too large for one.
        dated = rows.withColumn(YEAR, F.year("chart_week")).hint("rebalance", YEAR)
        dated.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(YEAR).parquet(self._path)

"""Comparison helpers for the tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ENTRY_SCHEMA = "artist string, title string, flag int"


def norm(value, digits: int = 9):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    return value


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(got, key=_key) == sorted(expected, key=_key)


def entries_df(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Entries with artist, title, flag and an entry_id numbered from 1."""
    with_ids = [(i + 1, *r) for i, r in enumerate(data)]
    return spark.createDataFrame(with_ids, "entry_id long, " + ENTRY_SCHEMA)

"""Which positions of a chart week never arrived, reported once a week after its first line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitparade.operators.history import with_slots
from hitparade.streaming.jobs import BATCH, _start, _write_batch

CHART_POSITIONS = 40
WAIT_DAYS = 7
_WAIT_MICROS = WAIT_DAYS * 24 * 3600 * 1_000_000
_WEEK = ("chart_code", "chart_week")


def _arrivals(lines: DataFrame) -> DataFrame:
    """The running state: for each chart week its first arrival and the positions that came in time.

    The aggregate keeps the first arrival of every position, and ``arrived`` has a bit for
    each that came within the wait. ``latest`` is the last arrival. Lines without
    a chart week share one row, as they tell the time too.
    """
    placed = with_slots(lines.select("value", F.col("arrived_at").cast("timestamp").alias("arrived_at"))).select(
        F.when(F.col("chart_week").isNotNull(), F.col("chart_code")).alias("chart_code"), "chart_week", "position",
        F.unix_micros("arrived_at").alias("micros"))
    positions = range(1, CHART_POSITIONS + 1)
    firsts = placed.groupBy(*_WEEK).agg(
        F.min("micros").alias("first"), F.max("micros").alias("latest"),
        *[F.min(F.when(F.col("position") == p, F.col("micros"))).alias(f"p{p}") for p in positions])
    in_time = [F.when(F.col(f"p{p}") <= F.col("first") + _WAIT_MICROS, F.lit(1 << p)).otherwise(0).cast("long")
               for p in positions]
    return firsts.select(*_WEEK, "first", "latest", reduce(lambda a, b: a.bitwiseOR(b), in_time).alias("arrived"))


def missing_positions(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Report chart_code, chart_week, position and due_at of every position missing when its week is due.

    ``lines`` is a stream with value and arrived_at, in order of arrival. A week is due
    seven days after its first line with a slot, and reported as soon as any later
    line of any chart has arrived. :func:`reported_positions` reads the reports.

    Each batch looks only at the weeks that it changed and those still waiting, which
    ``out/waiting`` keeps. A week due before the latest line of the batch before was
    reported then, so late lines don't start it again. A repeated batch replaces
    its own folders, so each report appears once, also after a restart.
    """
    spark = lines.sparkSession

    def write(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            weeks = changed.where("chart_week is not null").select(*_WEEK, "first", "arrived")
            latest, before = changed.agg(F.max("latest")).first()[0], None
            if batch_id:
                before = spark.read.parquet(f"{out}/latest/{BATCH}={batch_id - 1}").first()["latest"]
                waiting = spark.read.parquet(f"{out}/waiting/{BATCH}={batch_id - 1}")
                weeks = weeks.unionByName(waiting).groupBy(*_WEEK).agg(
                    F.min("first").alias("first"), F.bit_or("arrived").alias("arrived"))
            latest = max((t for t in (latest, before) if t is not None), default=None)
            due = F.col("first") + _WAIT_MICROS
            is_due = F.coalesce(due < F.lit(latest).cast("long"), F.lit(False))
            unreported = weeks if before is None else weeks.where(due >= before)
            numbers = F.sequence(F.lit(1), F.lit(CHART_POSITIONS))
            missing = F.filter(numbers, lambda p: F.getbit("arrived", p) == 0)
            _write_batch(unreported.where(is_due).select(
                *_WEEK, F.explode(missing).alias("position"), F.timestamp_micros(due).alias("due_at")),
                f"{out}/reports", batch_id)
            _write_batch(unreported.where(~is_due), f"{out}/waiting", batch_id)
            _write_batch(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), f"{out}/latest", batch_id)
        finally:
            changed.unpersist()

    return _start(_arrivals(lines).writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, None)


def reported_positions(spark: SparkSession, out: str) -> DataFrame:
    """chart_code, chart_week, position and due_at of every position reported so far."""
    return spark.read.parquet(f"{out}/reports").drop(BATCH)

"""Where jobs put what they write: output tables, quarantines and checkpoints.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``, read from the running session, so that every
executor sees it and a lost executor loses nothing. Each run writes to a new
folder, so nothing a job writes ever replaces another run's output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except NotImplementedError:
        current = None  # Spark Connect: only the configuration can name it
    if current:
        return current.rstrip("/")
    raise WorkspaceNotConfigured(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared folder if nothing has yet."""
    try:
        sc = spark.sparkContext
    except NotImplementedError:
        return  # Spark Connect: the server uses spark.checkpoint.dir itself
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/hitparade/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    This cuts the lineage and fixes the partition layout, so later steps read
    the same rows even if executors are lost and tasks are retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The schema comes from ``df``: a partitioned write of no rows leaves no file to tell it.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Ranking: top-k lists, top-k per group and a complete distributed ranking.

Order is always the count descending, then the key ascending in code-point
order (Spark compares strings by their UTF-8 bytes, which is the same order),
and ranks are 1, 2, 3, ... with no gaps or shared ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hitparade.plans.workspace import checkpointed, new_run_dir, write_table


def _order(key: str, by: str):
    return [F.col(by).desc(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str, k: int = 15, by: str = "n") -> DataFrame:
    """The first ``k`` rows by ``by`` descending then ``key``, with ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so only ``k`` rows ever meet in
    one task; the row numbers are assigned over those ``k`` rows alone.
    """
    order = _order(key, by)
    limited = counts.orderBy(*order).limit(k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in limited.columns])


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int = 15, by: str = "n") -> DataFrame:
    """The first ``k`` keys of every group, with ``rank`` inside the group.

    The filter on ``row_number`` lets Spark keep only ``k`` rows per group in
    each partition before the shuffle (a window group limit).
    """
    w = Window.partitionBy(group).orderBy(*_order(key, by))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", *[c for c in counts.columns if c != group])
    )


def rank_all(counts: DataFrame, key: str, by: str = "n", partitions: int | None = None) -> DataFrame:
    """Rank every row (1..N, no gaps) without moving all rows into one task.

    The rows are range-partitioned on the ranking order, so partition ``i``
    holds only rows that rank before those of partition ``i + 1``, and sorted
    inside each partition. A row's rank is its index inside its partition plus
    the sizes of all earlier partitions; the sizes form a table with one row
    per partition. The sorted rows are checkpointed once so that the sizes and
    the indexes are read from the same layout. Frequent counts shared by many
    keys are split across partitions by the key, so they are not hot.
    """
    spark = counts.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(key, by)
    ordered = (
        counts.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered = checkpointed(ordered)
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row index inside the partition in the lower 33 bits.
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: a size bound that does not grow with the data.
    return ordered.join(F.broadcast(offsets), "_part").select(
        *[c for c in counts.columns],
        (F.col("_offset") + local_index + 1).cast("bigint").alias("rank"),
    )


def rank_all_per_group(counts: DataFrame, group: str, key: str, by: str = "n") -> DataFrame:
    """Rank every row within its group (1..N, no gaps); a group may spread over many tasks.

    The rows move once, range-partitioned by group and ranking order, and are numbered
    as they lie. Only the first group of a partition can have begun in an earlier one,
    so what must be added is a table with at most one row per partition. Rows
    without a group have no ranking.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(group)
            changes = pc.not_equal(names.slice(1), names.slice(0, len(names) - 1)).to_numpy(zero_copy_only=False)
            places = np.arange(len(names))
            starts = np.maximum.accumulate(np.where(np.append(False, changes), places, 0))
            ranks = places - starts + 1
            if names[0].as_py() == last:
                ranks[starts == 0] += so_far
            last, so_far = names[-1].as_py(), int(ranks[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks, pa.int64())], [*batch.schema.names, "rank"])

    spark = counts.sparkSession
    order = [F.col(group).asc(), *_order(key, by)]
    ordered = (
        counts.where(F.col(group).isNotNull())
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    schema = StructType([*ordered.schema.fields]).add("rank", LongType())
    numbered = write_table(ordered.mapInArrow(number, schema), new_run_dir(spark, "ranking"))
    ends = numbered.groupBy("_part").agg(F.min(group).alias("first"), F.max(F.struct(group, "rank")).alias("last"))
    earlier = ends.select(F.col("_part").alias("_before"), F.col(f"last.{group}").alias("first"), F.col("last.rank").alias("_n"))
    begun = (
        ends.select("_part", "first").join(F.broadcast(earlier), "first").where("_before < _part")
        .groupBy("_part", F.col("first").alias(group)).agg(F.sum("_n").alias("_offset"))
    )
    return numbered.join(F.broadcast(begun), ["_part", group], "left").select(
        *counts.columns, (F.col("rank") + F.coalesce("_offset", F.lit(0))).alias("rank"))

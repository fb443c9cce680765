"""Connected components of an edge list, as joins and aggregates.

Works on edges of any orderable type and any shape: long chains and nodes with
very many neighbours alike. Two steps alternate until nothing changes. The
*large star* links every larger neighbour of a node to the smallest node the
node knows; the *small star* links a node and its smaller neighbours to the
smallest of them. Both keep components as they are and together shorten every
path, so the number of rounds grows with the logarithm of the longest chain.
Each step takes one minimum per node (with a partial aggregate before the
shuffle) and joins it back to the edges; no neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.plans.workspace import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Here ``high`` is the centre and ``low`` a neighbour, whichever is larger.
    nearest = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.where(F.col("low") > F.col("high"))
        .join(nearest, "high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(nearest, "high")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.unionByName(nearest.withColumnRenamed("least", "low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """node, component: the smallest node that a chain of pairs reaches.

    ``pairs`` has two columns of one type; their order, repeats, loops and
    nulls don't matter. Nodes without a link to another node are left out.
    """
    a, b = (F.col(c) for c in pairs.columns[:2])
    edges = checkpointed(
        pairs.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    before = _state(edges)
    while before[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )

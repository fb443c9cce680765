"""Artist families: connected components of artists linked by shared titles.

Two artists are in one family when a chain of shared titles joins them. Every
artist of a title is linked to the title's smallest artist, never to all the
others, so a title charted by thousands of artists costs one link per artist.
The links' connected components are the families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.operators.graph import connected_components


def artist_title_edges(entries: DataFrame) -> DataFrame:
    """Distinct (artist, title) pairs with both values present."""
    return (
        entries.where(F.col("artist").isNotNull() & F.col("title").isNotNull())
        .select("artist", "title")
        .distinct()
    )


def artist_components(entries: DataFrame) -> DataFrame:
    """artist, component (smallest artist reachable), size (artists in it)."""
    edges = artist_title_edges(entries)
    first = edges.groupBy("title").agg(F.min("artist").alias("first_artist"))
    linked = connected_components(edges.join(first, "title").select("artist", "first_artist"))
    artists = entries.where(F.col("artist").isNotNull()).select("artist").distinct()
    labels = artists.join(linked.withColumnRenamed("node", "artist"), "artist", "left").select(
        "artist", F.coalesce("component", "artist").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("artist", "component", "size")

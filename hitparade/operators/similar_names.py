"""Names that are probably misspellings of a more frequent one.

Two names are alike if they share most of their pieces, the stretches of three
characters in them. Comparing all names is out of the question, but alike names
must share one of their rarest pieces: of a name's ``s`` pieces, sorted from rare
to frequent, the first ``s - ceil(likeness * s) + 1`` are enough. Only names that
meet there are compared in full, so frequent pieces bring no one together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.songs import spelling_form
from hitparade.plans.workspace import checkpointed

PIECE = 3
MIN_LIKENESS = 0.5


def name_pieces(name: str) -> Column:
    """The distinct stretches of three characters in a name with a space at each end."""
    padded = F.concat(F.lit(" "), F.col(name), F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(name) + 3 - PIECE)
    return F.array_distinct(F.transform(starts, lambda i: F.substr(padded, i, F.lit(PIECE))))


def alike_names(names: DataFrame, likeness: float = MIN_LIKENESS) -> DataFrame:
    """a, b, n_a, n_b and likeness of all pairs of names that are alike enough, each pair once.

    ``names`` has distinct, non-empty values of ``name`` and their counts ``n``. The
    likeness is the number of shared pieces over that of all pieces of both.
    """
    pieces = checkpointed(names.select("name", "n", F.explode(name_pieces("name")).alias("piece")))
    frequency = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ordered = F.sort_array(F.collect_list(F.struct("names", "piece")))
    sets = checkpointed(
        pieces.join(frequency, "piece").groupBy("name", "n").agg(ordered.alias("o"))
        .select("name", "n", F.col("o.piece").alias("pieces"), F.size("o").alias("size")))
    least = likeness - 1e-9  # products such as 0.7 * 10 may come out too large
    rare = F.col("size") - F.ceil(F.col("size") * least) + 1
    keyed = sets.select("name", "size", F.explode(F.slice("pieces", F.lit(1), rare.cast("int"))).alias("piece"))
    # The names alone meet under a piece; what is needed to compare them is joined to the pairs that are left.
    met = (
        keyed.select(F.col("name").alias("a"), F.col("size").alias("size_a"), "piece")
        .join(keyed.select(F.col("name").alias("b"), F.col("size").alias("size_b"), "piece"), "piece")
        .where((F.col("a") < F.col("b")) & (F.col("size_a") >= least * F.col("size_b"))
               & (F.col("size_b") >= least * F.col("size_a")))
        .select("a", "b").distinct()
    )
    for side in ("a", "b"):
        met = met.join(sets.select(F.col("name").alias(side), F.col("n").alias(f"n_{side}"),
                                   F.col("pieces").alias(f"pieces_{side}")), side)
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    return (
        met.withColumn("shared", shared)
        .withColumn("likeness", F.col("shared") / (F.size("pieces_a") + F.size("pieces_b") - F.col("shared")))
        .where(F.col("likeness") >= likeness).select("a", "b", "n_a", "n_b", "likeness")
    )


def misspelled_artists(history: DataFrame) -> DataFrame:
    """name, likely_name, likeness, n_rows and n_likely_rows of all pairs of artists that are alike.

    Artists are compared by their forms, so case, punctuation and extra spaces don't
    count. ``likely_name`` is the one with more rows in ``history``, or the smaller of
    two with as many.
    """
    # Forms are made once per spelling.
    spellings = history.where("artist is not null").groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy(spelling_form("artist").alias("name")).agg(F.sum("n").alias("n")).where("name != ''")
    first_is_likely = F.col("n_a") >= F.col("n_b")

    def chosen(if_first: str, if_second: str) -> Column:
        return F.when(first_is_likely, F.col(if_first)).otherwise(F.col(if_second))

    return alike_names(names).select(
        chosen("b", "a").alias("name"), chosen("a", "b").alias("likely_name"), "likeness",
        chosen("n_b", "n_a").alias("n_rows"), chosen("n_a", "n_b").alias("n_likely_rows"))

"""Approximate counts in one pass with bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each group keeps
at most ``2 ** lg_k`` one-byte registers, starting from a compact list of
hashes while the group is small, so a long tail of small groups stays cheap
and a huge group never grows beyond the fixed register array. Partial
sketches are built in every input partition and merged after the shuffle, so
a hot group costs one small sketch per partition.

Frequent words use a frequent-items sketch (``approx_top_k``), which tracks at
most ``max_tracked`` candidates whatever the vocabulary size. Its count error
is bounded by a small multiple of (all occurrences / max_tracked), about
3.5 / max_tracked of the total; with the default 16384 candidates that is
about 0.02 %, and counts are exact while the vocabulary fits the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, is_stop_word
from hitparade.operators.counts import _tokens

# log2 of the register count: relative standard error about 1.04 / sqrt(2 ** lg_k),
# i.e. 0.4 % at 16 and 0.8 % at 14.
GLOBAL_LG_K = 16
PER_GROUP_LG_K = 14
TOP_K_TRACKED = 16384


def _sketched(column: str):
    # The sketch skips empty strings, but the empty title and the empty token
    # are values to count; a constant prefix keeps distinct values distinct.
    return F.concat(F.lit("v:"), F.col(column))


def approx_distinct(df: DataFrame, column: str, lg_k: int = GLOBAL_LG_K, name: str = "n") -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``column``."""
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketched(column), lg_k)).cast("double").alias(name)
    )


def approx_distinct_by(df: DataFrame, group: str, column: str, lg_k: int = PER_GROUP_LG_K,
                       name: str = "n") -> DataFrame:
    """Per non-null ``group``: the estimated number of distinct non-null ``column`` values."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketched(column), lg_k)).cast("double").alias(name))
    )


def approx_distinct_titles(entries: DataFrame) -> DataFrame:
    """n_titles: estimated distinct non-null titles."""
    return approx_distinct(entries, "title", name="n_titles")


def approx_distinct_titles_per_artist(entries: DataFrame) -> DataFrame:
    """artist, n_titles: estimated distinct titles of every artist."""
    return approx_distinct_by(entries, "artist", "title", name="n_titles")


def approx_vocabulary_size(entries: DataFrame) -> DataFrame:
    """n_tokens: estimated distinct title tokens, stop words and '' included."""
    return approx_distinct(_tokens(entries), "word", name="n_tokens")


def approx_top_words(entries: DataFrame, k: int = 15, stop_words=STOP_WORDS,
                     max_tracked: int = TOP_K_TRACKED) -> DataFrame:
    """word, n: the k most frequent non-stop words with estimated counts."""
    words = _tokens(entries).where(~is_stop_word("word", stop_words))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n")
    )

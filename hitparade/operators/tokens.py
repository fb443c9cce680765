"""Title tokenisation: one row per token occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, clean, is_stop_word, words


def tokenize_titles(entries: DataFrame, key: str = "entry_id") -> DataFrame:
    """One row per element of ``words(clean(title))``: key, pos (1-based), word.

    A null title gives no rows; an empty title gives one empty token.
    """
    cleaned = entries.select(key, clean("title").alias("_clean"))
    return cleaned.select(
        key, F.posexplode(words("_clean")).alias("pos0", "word")
    ).select(key, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def remove_stop_words(tokens: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Drop tokens in the stop list; positions are not renumbered."""
    return tokens.where(~is_stop_word("word", stop_words))


def remove_stop_table(tokens: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Drop tokens listed in a stop-word table (column ``word``).

    Matching is exact; null entries exclude nothing and repeats change
    nothing. The anti join lets Spark broadcast the list when its estimated
    size is small and shuffle it otherwise.
    """
    stop_set = stop_terms.select("word").where(F.col("word").isNotNull()).distinct()
    return tokens.join(stop_set, "word", "left_anti")

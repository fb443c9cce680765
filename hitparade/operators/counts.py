"""Grouped counts and distinct counts over chart entries.

Every grouped count is a hash aggregate with a partial (map-side) step, so a
key that holds a large share of the rows, such as a very frequent word or a
prolific artist, is collapsed inside each input partition before the
shuffle. Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, clean, is_hit, is_stop_word, only_hits, words
from hitparade.operators.tokens import remove_stop_table


def _tokens(entries: DataFrame, *keep: str) -> DataFrame:
    # The cleaned title gets its own projection so the regular expression runs
    # once per row; inside the generator it would run once per use.
    cleaned = entries.select(*keep, clean("title").alias("_clean"))
    return cleaned.select(*keep, F.explode(words("_clean")).alias("word"))


def token_counts(entries: DataFrame) -> DataFrame:
    """Occurrences of every title token, stop words and the empty token included."""
    return _tokens(entries).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(entries: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences of every non-stop title word; repeats inside a title all count."""
    return (
        _tokens(entries)
        .where(~is_stop_word("word", stop_words))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_counts_by(entries: DataFrame, group: str, stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences of every non-stop title word within each value of ``group``."""
    return (
        _tokens(entries, group)
        .where(~is_stop_word("word", stop_words))
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def custom_stop_word_counts(entries: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Occurrences of every token not listed in the ``stop_terms`` table."""
    # Counted first, so that a frequent word meets the list once.
    counts = _tokens(entries).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return remove_stop_table(counts, stop_terms)


def artist_counts(entries: DataFrame) -> DataFrame:
    """Entries per non-null artist, compared as exact text."""
    return (
        entries.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def artist_hit_counts(entries: DataFrame) -> DataFrame:
    """Hits per non-null artist; artists without hits have no row."""
    return (
        entries.where(F.col("artist").isNotNull() & only_hits("flag"))
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def artist_hit_rate(entries: DataFrame) -> DataFrame:
    """Entries, hits and hit percentage for every non-null artist."""
    return (
        entries.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_if(is_hit("flag")).alias("n_hits"),
        )
        .withColumn("pct", percent("n_hits", "n_entries"))
    )


def title_hit_counts(entries: DataFrame) -> DataFrame:
    """Hits per non-null title across artists; titles without hits have no row."""
    return (
        entries.where(F.col("title").isNotNull() & only_hits("flag"))
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_titles(entries: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null titles."""
    return entries.agg(F.count_distinct("title").alias("n"))


def distinct_hit_titles(entries: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null titles among hits."""
    return entries.where(only_hits("flag")).agg(F.count_distinct("title").alias("n"))


def vocabulary_size(entries: DataFrame) -> DataFrame:
    """One row: the number of distinct tokens, stop words and '' included."""
    return _tokens(entries).agg(F.count_distinct("word").alias("n"))


def shared_titles(entries: DataFrame) -> DataFrame:
    """Titles charted by two or more distinct artists.

    Rows are first collapsed to (title, artist) pairs, so a title's second
    aggregate sees at most one row per artist however many entries it has.
    """
    pairs = (
        entries.where(F.col("title").isNotNull() & F.col("artist").isNotNull())
        .groupBy("title", "artist")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_if(is_hit("flag")).alias("n_hits"),
        )
    )
    return (
        pairs.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_artists"),
            F.sum("n_entries").cast("bigint").alias("n_entries"),
            F.sum("n_hits").cast("bigint").alias("n_hits"),
        )
        .where(F.col("n_artists") >= 2)
    )


def percent(numerator, denominator):
    """``numerator / denominator * 100`` as a double; null when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)

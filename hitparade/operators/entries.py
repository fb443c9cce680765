"""Row-level operators on chart entries: filters and title normalisation.

An *entries* DataFrame has at least ``artist``, ``title`` and ``flag``; the
typed feed adds ``entry_id`` and the chart slot columns. These operators keep
every other column as it is, so they compose with any feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import clean, member_title, member_words, only_hits


def filter_hits(entries: DataFrame) -> DataFrame:
    """Keep the entries whose flag is exactly 1; exact repeats stay repeated."""
    return entries.where(only_hits("flag"))


def normalize_titles(entries: DataFrame, trim: bool = False) -> DataFrame:
    """Add the cleaned title.

    Without ``trim`` the new column is ``clean_title``: the title with the 29
    punctuation characters deleted, as title words are counted. With ``trim``
    it is ``member_title``: commas deleted and the ends trimmed first, as word
    membership is tested.
    """
    if trim:
        return entries.withColumn("member_title", member_title("title"))
    return entries.withColumn("clean_title", clean("title"))


def entries_with_word(entries: DataFrame, word: str) -> DataFrame:
    """Keep the entries whose title holds ``word`` as a whole member word.

    The comparison is exact and case-sensitive, so 'LOVELY' and 'Love' do not
    hold 'LOVE'. Null titles never match.
    """
    if word == "" or " " in word:
        return entries.where(F.array_contains(member_words("title"), F.lit(word)))
    # Between spaces, a token is the same as a stretch of text; the title is then cleaned once.
    padded = F.concat(F.lit(" "), member_title("title"), F.lit(" "))
    return entries.where(padded.contains(f" {word} "))

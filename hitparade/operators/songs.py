"""Songs across spellings and artists: a catalogue, and words that go with number ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, is_hit, is_stop_word, member_words

ALL_PUNCTUATION = r"[!-/:-@\[-`{-~]"


def spelling_form(text: str) -> Column:
    """A text without ASCII punctuation, in upper case, with single spaces and none at the ends."""
    letters = F.upper(F.regexp_replace(text, ALL_PUNCTUATION, ""))
    return F.trim(F.regexp_replace(letters, r"[\x00-\x20]+", " "))


FORMS = ["artist_form", "title_form"]


def _songs_with_forms(history: DataFrame) -> DataFrame:
    spellings = (
        history.where("artist is not null and title is not null")
        .groupBy("artist", "title")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_hit("flag")).alias("hits"), F.min("chart_week").alias("first"),
             F.max("chart_week").alias("last"), F.min("position").alias("best"))
    )
    # Forms are made once per spelling, and a song's rows are already counted when they meet.
    named = F.min(F.struct((-F.col("n")).alias("order"), "artist", "title"))
    return (
        spellings.groupBy(*[spelling_form(c).alias(f) for c, f in zip(("artist", "title"), FORMS)])
        .agg(named.alias("name"), F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_entries"),
             F.sum("hits").alias("n_hits"), F.min("first").alias("first_week"), F.max("last").alias("last_week"),
             F.min("best").alias("peak"))
        .select(*FORMS, "name.artist", "name.title", "n_spellings", "n_entries", "n_hits", "first_week", "last_week",
                "peak")
    )


def song_catalogue(history: DataFrame) -> DataFrame:
    """One row per song, with spellings joined that have equal forms.

    ``history`` has artist, title, flag, chart_week and position. The most
    frequent spelling names the song, ties going to the smallest. Rows without
    an artist or title are left out.
    """
    return _songs_with_forms(history).drop(*FORMS)


def year_end_charts(history: DataFrame) -> DataFrame:
    """Each chart's songs of a year, ranked by the points of their weekly positions.

    Position 1 earns 40 points, position 40 one, and later ones none. Spellings of
    one song share its points and the name it has in the catalogue. Songs with
    equal points share a rank.
    """
    names = _songs_with_forms(history).select(*FORMS, "artist", "title")
    earned = F.greatest(F.lit(0), 41 - F.col("position"))
    # Every day of the year is a bit in one of six numbers, so that distinct weeks take no exchange of their own.
    day = F.dayofyear("chart_week")
    bit = F.expr("shiftleft(1L, dayofyear(chart_week) % 64)")
    weeks = sum(F.bit_count(F.coalesce(F.bit_or(F.when(F.floor(day / 64) == i, bit)), F.lit(0))) for i in range(6))
    totals = (
        history.where("artist is not null and title is not null")
        .groupBy("chart_code", F.year("chart_week").alias("year"),
                 *[spelling_form(c).alias(f) for c, f in zip(("artist", "title"), FORMS)])
        .agg(F.sum(F.when(F.col("position") >= 1, earned).otherwise(0)).alias("points"),
             weeks.cast("bigint").alias("weeks"))
    )
    by_points = Window.partitionBy("chart_code", "year").orderBy(F.desc("points"))
    return totals.join(names, FORMS).select(
        "chart_code", "year", F.rank().over(by_points).alias("rank"), "artist", "title", "points", "weeks")


def word_hit_odds(entries: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """word, n_songs, n_hit_songs and odds_ratio: how much a word goes with hits within artists.

    The odds of a hit with and without the word are compared among the songs of
    one artist at a time and pooled over artists (the Mantel-Haenszel ratio), so
    words of successful artists don't look like lucky words. A song counts once
    however long it charted. The ratio is null if no artist has both a hit
    without the word and a song with it that was none.
    """
    songs = (
        entries.where("artist is not null and title is not null")
        .groupBy("artist", "title").agg(F.max(is_hit("flag").cast("long")).alias("hit"))
    )
    artists = songs.groupBy("artist").agg(F.count(F.lit(1)).alias("m"), F.sum("hit").alias("hits"))
    held = (
        songs.select("artist", "hit", F.explode(F.array_distinct(member_words("title"))).alias("word"))
        .where(~is_stop_word("word", stop_words))
        .groupBy("artist", "word").agg(F.count(F.lit(1)).alias("songs"), F.sum("hit").alias("a"))
    )
    b, c = F.col("hits") - F.col("a"), F.col("songs") - F.col("a")
    d = F.col("m") - F.col("songs") - b
    return (
        held.join(artists, "artist").groupBy("word")
        .agg(F.sum("songs").alias("n_songs"), F.sum("a").alias("n_hit_songs"),
             F.sum(F.col("a") * d / F.col("m")).alias("with_word"), F.sum(b * c / F.col("m")).alias("without"))
        .select("word", "n_songs", "n_hit_songs",
                F.when(F.col("without") > 0, F.col("with_word") / F.col("without")).alias("odds_ratio"))
    )

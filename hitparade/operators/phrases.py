"""Combinations of words that many song titles share, in any order and of any size.

A combination is reported if it can't be extended without losing songs (it is
*closed*), so a medley that charted often gives one phrase instead of all subsets of
its words. Only words that are frequent themselves can take part. There are few of
those at any number of songs, so the words of a title fit in a bit mask, and the
largest extension of a combination is the bitwise AND over the songs that have it.

The search goes level by level, from the titles' single words on. Each level is one
aggregate over the songs that hold the combinations found so far. A combination is
reached from one other alone: an extension that brings in a word of an earlier
number than the one it was made with belongs to another branch and ends there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, is_stop_word, member_words
from hitparade.plans.workspace import checkpointed

MIN_SHARE = 0.005
_BITS = 32


def _bit(number: Column, part: int) -> Column:
    """The bit of a word in part ``part`` of a mask, or 0 if it lies in another one."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (number % _BITS).cast("int"))
    return F.when(F.floor(number / _BITS) == part, one).otherwise(F.lit(0).cast("long"))


def _word_sets(titles: DataFrame, words: DataFrame, parts: int) -> DataFrame:
    """m0, m1, ..., numbers and n: every set of frequent words and the songs with exactly that set."""
    held = titles.select("title", "n", F.explode("words").alias("word")).join(words, "word")
    masks = [F.bit_or(_bit(F.col("number"), i)).alias(f"m{i}") for i in range(parts)]
    sets = held.groupBy("title", "n").agg(*masks, F.sort_array(F.collect_list("number")).alias("numbers"))
    return sets.groupBy(*[f"m{i}" for i in range(parts)], "numbers").agg(F.sum("n").alias("n"))


def title_phrases(entries: DataFrame, min_share: float = MIN_SHARE, stop_words=STOP_WORDS) -> DataFrame:
    """words (joined by spaces, in order) and n_songs of every closed combination of two or more words.

    A song is a distinct artist and title of ``entries``; rows without one of them
    don't count. A combination is frequent if at least ``min_share`` of all songs
    hold it.
    """
    songs = entries.where("artist is not null and title is not null").select("artist", "title").distinct()
    titles = checkpointed(
        songs.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
        .select("title", "n", F.filter(F.array_distinct(member_words("title")), lambda w: ~is_stop_word(w, stop_words)).alias("words")))
    total = titles.agg(F.sum("n")).scalar()
    enough = F.col("n") >= F.lit(min_share) * F.coalesce(total, F.lit(0)) - 1e-9
    # At most (words of a title) / min_share words, whatever the number of songs.
    frequent = [r["word"] for r in titles.select("n", F.explode("words").alias("word")).groupBy("word")
                .agg(F.sum("n").alias("n")).where(enough).select("word").orderBy("word").collect()]
    spark = entries.sparkSession
    words = spark.createDataFrame(list(enumerate(frequent)), "number int, word string")
    parts = len(frequent) // _BITS + 1
    masks = [f"m{i}" for i in range(parts)]
    sets = checkpointed(_word_sets(titles, words, parts))

    def has(mask: str, number: Column) -> Column:
        return reduce(lambda rest, i: rest | (F.col(f"{mask}m{i}").bitwiseAND(_bit(number, i)) != 0), range(parts), F.lit(False))

    def earlier(number: Column, part: int) -> Column:
        """A mask of all words with a smaller number."""
        size = F.greatest(F.lit(0), F.least(F.lit(_BITS), number - part * _BITS)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), size) - 1

    # ``last`` is the word a combination was made with; ``least`` a word of it, by which its songs are found.
    word = F.explode("numbers").alias("last")
    closed = [F.bit_and(m).alias(m) for m in masks]
    level = checkpointed(sets.select("n", *masks, word).groupBy("last").agg(F.sum("n").alias("n"), *closed).where(enough)
                         .where(reduce(lambda ok, i: ok & (F.col(f"m{i}").bitwiseAND(earlier(F.col("last"), i)) == 0),
                                       range(parts), F.lit(True))))
    found = []
    while not level.isEmpty():
        found.append(level.select("n", *masks))
        known = level.select(F.col("last").alias("least"), *[F.col(m).alias(f"p_{m}") for m in masks])
        holding = sets.select("n", "numbers", *masks, F.explode("numbers").alias("least")).join(known, "least")
        for m in masks:
            holding = holding.where(F.col(m).bitwiseAND(F.col(f"p_{m}")) == F.col(f"p_{m}"))
        grown = (
            holding.select("*", word).where((F.col("last") > F.col("least")) & ~has("p_", F.col("last")))
            .groupBy(*[f"p_{m}" for m in masks], "last").agg(F.sum("n").alias("n"), *closed).where(enough)
        )
        for i, m in enumerate(masks):
            before = earlier(F.col("last"), i)
            grown = grown.where(F.col(m).bitwiseAND(before) == F.col(f"p_{m}").bitwiseAND(before))
        level = checkpointed(grown.select("last", "n", *masks))
    if not found:
        return spark.createDataFrame([], "words string, n_songs long")
    names = F.array(*[F.lit(w) for w in frequent])
    held = F.filter(F.sequence(F.lit(0), F.lit(len(frequent) - 1)), lambda i: has("", i))
    return (
        reduce(DataFrame.unionByName, found).select(held.alias("held"), F.col("n").alias("n_songs")).where("size(held) > 1")
        .select(F.array_join(F.transform("held", lambda i: F.get(names, i)), " ").alias("words"), "n_songs")
    )

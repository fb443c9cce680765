"""Word membership: how many entries and hits hold a word.

An entry *holds* a word when the word is among the member words of its title
(commas deleted, ends trimmed, punctuation stripped, split at spaces). An entry
counts once per word however often the word appears in its title.

Instead of one filtered scan per word, every entry is exploded into its
distinct member words once and counted in one aggregate: narrowed first by a
broadcast semi join when the requested words are a proven-small list, joined to
the requested words after counting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, clean, is_hit, is_stop_word, member_title, words
from hitparade.operators.counts import distinct_hit_titles, percent


def held_words(entries: DataFrame) -> DataFrame:
    """One row per (entry, distinct member word): word, hit."""
    # The member title gets its own projection so its regular expressions run
    # once per row rather than once per use inside the generator.
    titled = entries.select(member_title("title").alias("_member"), is_hit("flag").alias("hit"))
    return titled.select(F.explode(F.array_distinct(words("_member"))).alias("word"), "hit")


def distinct_terms(terms: DataFrame) -> DataFrame:
    """The distinct non-null values of a ``word`` column, taken exactly as typed."""
    return terms.select("word").where(F.col("word").isNotNull()).distinct()


def term_hit_counts(entries: DataFrame, terms: DataFrame, bounded: bool = False) -> DataFrame:
    """For each distinct term: word, n_entries, n_hits; terms held by nothing get 0.

    ``bounded`` says the caller has proven that ``terms`` is small (such as a
    top-k list): the terms are then broadcast and filter the exploded words
    inside each input split, before anything is aggregated. Otherwise every
    held word is first counted (a partial aggregate collapses a hot word in
    each split) and the counts, one row per word, are joined to the terms
    with Spark's own choice of strategy, so no join ever sees the rows of a
    hot word one by one.
    """
    words = distinct_terms(terms)
    held = held_words(entries)
    if bounded:
        held = held.join(F.broadcast(words), "word", "left_semi")
    counts = held.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if("hit").alias("n_hits")
    )
    if bounded:
        # At most one row per term survives the semi join.
        counts = F.broadcast(counts)
    return words.join(counts, "word", "left").select(
        "word",
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
    )


def term_hit_rates(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """For each term: word, n_entries, n_hits, rate and share of hit titles.

    rate = n_hits / n_entries * 100 and share = n_hits / distinct hit titles
    * 100, each null when its denominator is 0.
    """
    hit_titles = distinct_hit_titles(entries).scalar()
    return term_hit_counts(entries, terms).select(
        "word",
        "n_entries",
        "n_hits",
        percent("n_hits", "n_entries").alias("rate"),
        percent("n_hits", hit_titles).alias("share"),
    )


def word_hit_stats(entries: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences, holding entries and holding hits for every non-stop word.

    One explode per entry carries both its title tokens (each occurrence
    counts toward ``n``) and its distinct member words (each counts once
    toward ``n_entries`` and, for a hit, ``n_hits``), so a single aggregate
    yields all three. Rows: every word of the word counts, i.e. with n > 0.
    """
    hit = F.col("hit")
    item = "struct<word:string,occ:bigint,held:bigint,held_hit:bigint>"
    occurrences = F.transform(
        words("_clean"),
        lambda w: F.struct(w.alias("word"), F.lit(1).cast("bigint").alias("occ"),
                           F.lit(0).cast("bigint").alias("held"), F.lit(0).cast("bigint").alias("held_hit")),
    )
    holdings = F.transform(
        F.array_distinct(words("_member")),
        lambda w: F.struct(w.alias("word"), F.lit(0).cast("bigint").alias("occ"),
                           F.lit(1).cast("bigint").alias("held"), hit.alias("held_hit")),
    )
    items = F.concat(
        F.coalesce(occurrences, F.array().cast(f"array<{item}>")),
        F.coalesce(holdings, F.array().cast(f"array<{item}>")),
    )
    titled = entries.select(
        clean("title").alias("_clean"),
        member_title("title").alias("_member"),
        is_hit("flag").cast("long").alias("hit"),
    )
    return (
        titled.select(F.explode(items).alias("i"))
        .select("i.*")
        .where(~is_stop_word("word", stop_words))
        .groupBy("word")
        .agg(
            F.sum("occ").alias("n"),
            F.sum("held").alias("n_entries"),
            F.sum("held_hit").alias("n_hits"),
        )
        .where(F.col("n") > 0)
    )


def word_hit_rate_all(entries: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Hit rate and share of hit titles for every non-stop title word."""
    hit_titles = distinct_hit_titles(entries).scalar()
    return word_hit_stats(entries, stop_words).select(
        "word",
        "n",
        "n_entries",
        "n_hits",
        percent("n_hits", "n_entries").alias("rate"),
        percent("n_hits", hit_titles).alias("share"),
    )

"""The ranked chart reports.

R0  every non-stop title word with its occurrences, ranked
R1  top words: the most frequent non-stop title words
R2  top artists: the artists with the most entries
R3  top hit artists: the artists with the most hits
R4  word hit rate: for each R1 word, hits holding it / entries holding it * 100
R5  word hit share: for each R1 word, hits holding it / distinct hit titles * 100
R6  token ratio: the most frequent tokens (stop words and '' included),
    occurrences / distinct tokens * 100
R7  title ratio: the titles with the most hits, hits / distinct titles * 100

R5 to R7 divide a row or occurrence count by a distinct count, so they can
exceed 100. Each report carries the count it is ranked by as ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.text import STOP_WORDS, is_stop_word
from hitparade.operators import counts as C
from hitparade.operators import stats as S
from hitparade.operators.membership import term_hit_counts
from hitparade.operators.ranking import rank_all, top_k
from hitparade.plans.workspace import checkpointed

REPORT_COLUMNS = ["section", "rank", "key", "n", "pct"]


def top_words(entries: DataFrame, k: int = 15, stop_words=STOP_WORDS) -> DataFrame:
    """R1: rank, word, n."""
    return top_k(C.word_counts(entries, stop_words), "word", k)


def top_artists(entries: DataFrame, k: int = 15) -> DataFrame:
    """R2: rank, artist, n."""
    return top_k(C.artist_counts(entries), "artist", k)


def top_hit_artists(entries: DataFrame, k: int = 15) -> DataFrame:
    """R3: rank, artist, n (artists with at least one hit)."""
    return top_k(C.artist_hit_counts(entries), "artist", k)


def _with_membership(entries: DataFrame, top: DataFrame) -> DataFrame:
    """Join the top words (at most k rows) to their holding entry and hit counts."""
    held = term_hit_counts(entries, top.select("word"), bounded=True)
    return top.join(F.broadcast(held), "word", "left")


def word_hit_rate(entries: DataFrame, k: int = 15, stop_words=STOP_WORDS) -> DataFrame:
    """R4: rank, word, n, pct = hits holding the word / entries holding it * 100."""
    top = top_words(entries, k, stop_words)
    return (
        _with_membership(entries, top)
        .select("rank", "word", "n", C.percent("n_hits", "n_entries").alias("pct"))
        .orderBy("rank")
    )


def word_hit_share(entries: DataFrame, k: int = 15, stop_words=STOP_WORDS) -> DataFrame:
    """R5: rank, word, n, pct = hits holding the word / distinct hit titles * 100."""
    top = top_words(entries, k, stop_words)
    hit_titles = C.distinct_hit_titles(entries).scalar()
    return (
        _with_membership(entries, top)
        .select("rank", "word", "n", C.percent("n_hits", hit_titles).alias("pct"))
        .orderBy("rank")
    )


def token_vocabulary_ratio(entries: DataFrame, k: int = 15) -> DataFrame:
    """R6: rank, word, n, pct = occurrences / distinct tokens * 100."""
    tokens = C.token_counts(entries)
    vocabulary = tokens.agg(F.count(F.lit(1))).scalar()
    return (
        top_k(tokens, "word", k)
        .select("rank", "word", "n", C.percent("n", vocabulary).alias("pct"))
        .orderBy("rank")
    )


def title_hit_ratio(entries: DataFrame, k: int = 15) -> DataFrame:
    """R7: rank, title, n, pct = hits with the title / distinct titles * 100."""
    titles = C.distinct_titles(entries).scalar()
    return (
        top_k(C.title_hit_counts(entries), "title", k)
        .select("rank", "title", "n", C.percent("n", titles).alias("pct"))
        .orderBy("rank")
    )


def ranked_word_counts(entries: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """R0: every non-stop word with n and a complete rank (1..N)."""
    return rank_all(C.word_counts(entries, stop_words), "word").select("word", "n", "rank")


def _section_candidates(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The rows that R2, R3, R6 and R7 rank by ``n``, in one scan.

    A token is a candidate for R6, an artist for R2 and, with hits, for R3
    (ranked by hits), a title with hits for R7 (ranked by hits).
    """
    kind, n, hits = F.col("kind"), F.col("n"), F.col("n_hits")

    def item(section: str, value):
        return F.struct(F.lit(section).alias("section"), value.cast("bigint").alias("n"))

    none = F.array().cast("array<struct<section:string,n:bigint>>")
    per_row = (
        F.when((kind == S.TOKEN) & (n > 0), F.array(item("R6", n)))
        .when(kind == S.ARTIST,
              F.when(hits > 0, F.array(item("R2", n), item("R3", hits)))
              .otherwise(F.array(item("R2", n))))
        .when((kind == S.TITLE) & (hits > 0), F.array(item("R7", hits)))
        .otherwise(none)
    )
    return stats.select(*by, "key", "held", "held_hits", F.explode(per_row).alias("s")).select(
        *by, "s.section", "key", "s.n", "held", "held_hits")


def chart_report_from_stats(stats: DataFrame, k: int = 15, stop_words=STOP_WORDS,
                            by: tuple[str, ...] = ()) -> DataFrame:
    """R1 to R7 as one table from :func:`hitparade.operators.stats.key_stats`.

    ``stats`` should be materialised (checkpointed or written) since it is read
    twice: for the totals, and for the ranked sections, which are cut in one
    window. The filter on the row number lets Spark keep only the first rows of
    each section in each partition before the shuffle, so a section as large as
    the vocabulary never meets in one task. Every token is sorted once for R1
    and R6: the top k words are among the first k tokens and as many more as
    there are stop words. Their rows also hold the membership counts for R4 and
    R5. With ``by`` (the grouping of ``stats``) every group gets its own seven
    sections; rows without a group have no totals, and so no percentages.
    """
    section, rank = F.col("section"), F.col("rank")
    order = Window.partitionBy(*by, "section").orderBy(F.col("n").desc(), F.col("key").asc())
    is_word = ~is_stop_word("key", stop_words)
    words_so_far = F.count_if(is_word).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (
        _section_candidates(stats, by)
        .select("*", F.row_number().over(order).alias("rank"), words_so_far.alias("words_so_far"))
        .where(rank <= k + len(stop_words))
    )

    if by:
        # One row per group and section that needs them: joined as the sections already lie.
        sizes = S.totals(stats, by).select(
            *by, F.explode(F.array(F.lit("R6"), F.lit("R7"))).alias("section"),
            "n_titles", "n_hit_titles", "n_vocabulary")
        ranked = ranked.join(sizes, [*by, "section"], "left")
        vocabulary, titles, hit_titles = F.col("n_vocabulary"), F.col("n_titles"), F.col("n_hit_titles")
    else:
        t = S.totals(stats).select(F.struct("n_titles", "n_hit_titles", "n_vocabulary")).scalar()
        vocabulary, titles, hit_titles = (
            t.getField("n_vocabulary"), t.getField("n_titles"), t.getField("n_hit_titles"))

    def place(name, at, pct):
        return F.struct(name.alias("section"), at.cast("int").alias("rank"), pct.cast("double").alias("pct"))

    none = F.lit(None)
    word_rank = F.when(is_word, F.col("words_so_far"))
    held = F.when(vocabulary.isNotNull(), F.col("held"))
    places = F.when(section == "R6", F.array(
        place(F.lit("R1"), word_rank, none),
        place(F.lit("R4"), word_rank, C.percent("held_hits", held)),
        place(F.lit("R5"), word_rank, C.percent("held_hits", hit_titles)),
        place(F.lit("R6"), rank, C.percent("n", vocabulary)),
    )).otherwise(F.array(place(section, rank, F.when(section == "R7", C.percent("n", titles)))))
    return (
        ranked.select(*by, "key", "n", F.explode(places).alias("p"))
        .select(*by, "p.section", "p.rank", "key", "n", "p.pct")
        .where(rank <= k)
    )


def chart_report(entries: DataFrame, k: int = 15, stop_words=STOP_WORDS) -> DataFrame:
    """R1 to R7 (section, rank, key, n, pct) over any entries DataFrame.

    The key statistics (with membership counts) are aggregated in one pass
    over the entries and checkpointed, since all seven sections read them.
    """
    stats = checkpointed(S.key_stats(entries.select("artist", "title", "flag")))
    return chart_report_from_stats(stats, k, stop_words)


def chart_report_by(entries: DataFrame, by: tuple[str, ...] = ("chart_code",), k: int = 15,
                    stop_words=STOP_WORDS) -> DataFrame:
    """R1 to R7 for every value of ``by`` (default: each chart), as one table
    (*by, section, rank, key, n, pct), from one pass over the entries."""
    stats = checkpointed(S.key_stats(entries.select(*by, "artist", "title", "flag"), by=tuple(by)))
    return chart_report_from_stats(stats, k, stop_words, tuple(by))

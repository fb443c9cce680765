"""Batch jobs over the chart tables in a data folder.

Each job takes a SparkSession and the folder that holds the tables
(``chart_entries.parquet``, ``chart_lines.parquet``, ``watch_terms.parquet``,
``stop_terms.parquet``) and returns a DataFrame. Jobs whose output is a table
write it under a new folder in the session's shared checkpoint folder (or
``out_dir`` when given) and return the table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.grammar import OK
from hitparade.functions.text import STOP_WORDS
from hitparade.operators import classifier as H
from hitparade.operators import components as G
from hitparade.operators import counts as C
from hitparade.operators import deliveries as DL
from hitparade.operators import entries as E
from hitparade.operators import lines as L
from hitparade.operators import membership as M
from hitparade.operators import printout as P
from hitparade.operators import reports as R
from hitparade.operators import runs as RU
from hitparade.operators import sketches as K
from hitparade.operators import slots as SL
from hitparade.operators import stats as S
from hitparade.operators import tokens as T
from hitparade.operators.ranking import rank_all, top_k_per_group
from hitparade.plans.chart_table import YearlyTable
from hitparade.plans.workspace import new_run_dir, write_table
from hitparade.sources.text_files import scan_lines
from hitparade.sources.tables import (
    read_entries, read_lines, read_stop_terms, read_watch_terms,
)

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- entries


def filter_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart entries that are hits (flag exactly 1), all columns unchanged."""
    return E.filter_hits(read_entries(spark, data_dir))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id, title and clean_title: the title without punctuation."""
    return E.normalize_titles(read_entries(spark, data_dir)).select(
        "entry_id", "title", "clean_title"
    )


def normalize_titles_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id, title and member_title: commas deleted, trimmed, cleaned."""
    return E.normalize_titles(read_entries(spark, data_dir), trim=True).select(
        "entry_id", "title", "member_title"
    )


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id, pos, word: one row per title token occurrence."""
    return T.tokenize_titles(read_entries(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens without the built-in stop words and the empty token."""
    return T.remove_stop_words(T.tokenize_titles(read_entries(spark, data_dir)))


def entries_with_word(spark: SparkSession, data_dir: str, word: str = "LOVE") -> DataFrame:
    """Chart entries whose title holds ``word`` as a whole member word."""
    return E.entries_with_word(read_entries(spark, data_dir), word)


# ---------------------------------------------------------------- counts


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n: occurrences of every non-stop title word."""
    return C.word_counts(read_entries(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n: occurrences of every title token, stop words and '' included."""
    return C.token_counts(read_entries(spark, data_dir))


def custom_stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n: title word counts with the stop list read from ``stop_terms``."""
    return C.custom_stop_word_counts(
        read_entries(spark, data_dir), read_stop_terms(spark, data_dir)
    )


def artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """artist, n: entries per artist."""
    return C.artist_counts(read_entries(spark, data_dir))


def artist_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """artist, n: hits per artist, artists with at least one hit."""
    return C.artist_hit_counts(read_entries(spark, data_dir))


def artist_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """artist, n_entries, n_hits, pct for every artist."""
    return C.artist_hit_rate(read_entries(spark, data_dir))


def title_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """title, n: hits per title across artists."""
    return C.title_hit_counts(read_entries(spark, data_dir))


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """n: distinct non-null titles."""
    return C.distinct_titles(read_entries(spark, data_dir))


def distinct_hit_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """n: distinct non-null titles among hits."""
    return C.distinct_hit_titles(read_entries(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """n: distinct title tokens, stop words and '' included."""
    return C.vocabulary_size(read_entries(spark, data_dir))


def chart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: entries, hits, distinct titles, distinct hit titles, tokens, vocabulary."""
    return S.totals(S.key_stats(read_entries(spark, data_dir), with_held=False))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """title, n_artists, n_entries, n_hits for titles charted by 2+ artists."""
    return C.shared_titles(read_entries(spark, data_dir))


# ---------------------------------------------------------------- membership


def word_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n_entries for each watch term."""
    return M.term_hit_counts(
        read_entries(spark, data_dir), read_watch_terms(spark, data_dir)
    ).select("word", "n_entries")


def word_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n_hits for each watch term."""
    return M.term_hit_counts(
        read_entries(spark, data_dir), read_watch_terms(spark, data_dir)
    ).select("word", "n_hits")


def watch_term_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n_entries, n_hits, rate, share for each watch term."""
    return M.term_hit_rates(read_entries(spark, data_dir), read_watch_terms(spark, data_dir))


def word_hit_rate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n, n_entries, n_hits, rate, share for every non-stop title word."""
    return M.word_hit_rate_all(read_entries(spark, data_dir))


# ---------------------------------------------------------------- reports


def top_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R1: rank, word, n."""
    return R.top_words(read_entries(spark, data_dir), k)


def top_artists(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R2: rank, artist, n."""
    return R.top_artists(read_entries(spark, data_dir), k)


def top_hit_artists(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R3: rank, artist, n."""
    return R.top_hit_artists(read_entries(spark, data_dir), k)


def word_hit_rate(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R4: rank, word, n, pct."""
    return R.word_hit_rate(read_entries(spark, data_dir), k)


def word_hit_share(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R5: rank, word, n, pct."""
    return R.word_hit_share(read_entries(spark, data_dir), k)


def token_vocabulary_ratio(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R6: rank, word, n, pct."""
    return R.token_vocabulary_ratio(read_entries(spark, data_dir), k)


def title_hit_ratio(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """R7: rank, title, n, pct."""
    return R.title_hit_ratio(read_entries(spark, data_dir), k)


def yearly_top_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """year, rank, word, n: the top non-stop title words of each chart year."""
    entries = read_entries(spark, data_dir).withColumn("year", F.year("chart_week"))
    counts = C.word_counts_by(entries, "year")
    return top_k_per_group(counts, "year", "word", k).select("year", "rank", "word", "n")


def yearly_top_artists(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """year, rank, artist, n: the artists with the most entries in each chart year."""
    entries = read_entries(spark, data_dir).withColumn("year", F.year("chart_week"))
    counts = (
        entries.where(F.col("artist").isNotNull())
        .groupBy("year", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k_per_group(counts, "year", "artist", k).select("year", "rank", "artist", "n")


def ranked_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """R0 written as a table ordered by rank: word, n, rank."""
    ranked = R.ranked_word_counts(read_entries(spark, data_dir))
    out = out_dir or new_run_dir(spark, "ranked_word_counts")
    return write_ranked(ranked, out)


def chart_report_by_chart(spark: SparkSession, data_dir: str, k: int = 15,
                          stop_words=STOP_WORDS, out_dir: str | None = None) -> DataFrame:
    """chart_code, section, rank, key, n, pct: the seven reports of every chart,
    written as one table."""
    report = R.chart_report_by(read_entries(spark, data_dir), ("chart_code",), k, stop_words)
    out = out_dir or new_run_dir(spark, "chart_report_by_chart")
    return write_table(report, out, sort_within=["chart_code", "section", "rank"])


def chart_report(spark: SparkSession, data_dir: str, k: int = 15,
                 stop_words=STOP_WORDS, out_dir: str | None = None) -> DataFrame:
    """R1 to R7 in one table (section, rank, key, n, pct), written once."""
    entries = read_entries(spark, data_dir)
    out = out_dir or new_run_dir(spark, "chart_report")
    return report_from_entries(entries, out, k, stop_words)


# ---------------------------------------------------------------- lines


def tag_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, status, artist, title, flag, raw for every delivered line."""
    return L.tag_lines(read_lines(spark, data_dir).select("line_id", "value"))


def parse_chart_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, artist, title, flag of the ok lines, written as a table."""
    parsed = L.parse_lines(read_lines(spark, data_dir).select("line_id", "value"))
    out = out_dir or new_run_dir(spark, "parse_chart_lines")
    return write_table(parsed, out)


def parse_lines_keep_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, artist, title, flag for every line, failures as placeholders."""
    return L.parse_lines_keep_failures(read_lines(spark, data_dir).select("line_id", "value"))


def parse_lines_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and write every line, or fail naming a line that is not ok.

    Raises :class:`BadLineError`; the failed write commits no files.
    """
    parsed = L.parse_lines_strict(read_lines(spark, data_dir).select("line_id", "value"))
    return write_checked(parsed, out_dir or new_run_dir(spark, "parse_lines_strict"))


def write_checked(parsed: DataFrame, out: str) -> DataFrame:
    """Write parsed lines; a line that a strict parse refuses raises :class:`BadLineError`."""
    try:
        return write_table(parsed, out)
    except Exception as exc:  # Spark wraps the task error; surface ours
        message = str(exc)
        if L.STRICT_ERROR_PREFIX in message:
            start = message.index(L.STRICT_ERROR_PREFIX)
            raise BadLineError(message[start:].splitlines()[0]) from exc
        raise


class BadLineError(ValueError):
    """A chart line that is not ok reached a strict parse."""


def line_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_file, status, n: lines per delivered file and status."""
    return L.line_status_summary(read_lines(spark, data_dir))


def chart_report_from_lines(spark: SparkSession, data_dir: str, k: int = 15,
                            stop_words=STOP_WORDS, out_dir: str | None = None) -> DataFrame:
    """Whole job from delivered lines to the seven reports.

    Writes under ``out_dir``: ``lines/`` (every line tagged once, partitioned
    by status), ``quarantine/`` (the bad lines: line_id, value, status),
    ``status_counts/`` and ``report/``. Bad lines never stop the job.
    """
    out = out_dir or new_run_dir(spark, "chart_report_from_lines")
    entries = ingest_lines(read_lines(spark, data_dir), out)
    return report_from_entries(entries, f"{out}/report", k, stop_words)


def chart_report_from_text_files(spark: SparkSession, path: str, k: int = 15, stop_words=STOP_WORDS,
                                 on_malformed: str = "drop", out_dir: str | None = None) -> DataFrame:
    """Whole job from the text files under ``path`` to the seven reports.

    Lines that are not ok are set aside in a quarantine table with their file
    (``drop``), counted as placeholder entries (``keep``), or stop the job
    before anything is reported (``fail``, with :class:`BadLineError`).
    """
    out = out_dir or new_run_dir(spark, "chart_report_from_text_files")
    # Chart files are small and many; their lines are brought together, so that the tables have few files.
    lines = scan_lines(spark, path).hint("rebalance")
    if on_malformed == "drop":
        entries = ingest_lines(lines, out)
    else:
        entries = write_checked(L.parse_entries(lines, on_malformed), f"{out}/entries")
    return report_from_entries(entries, f"{out}/report", k, stop_words)


def word_list_from_lines(spark: SparkSession, data_dir: str, stop_words=STOP_WORDS,
                         out_dir: str | None = None) -> DataFrame:
    """Whole job from delivered lines to the complete ranked word list."""
    out = out_dir or new_run_dir(spark, "word_list_from_lines")
    entries = ingest_lines(read_lines(spark, data_dir), out)
    ranked = rank_all(C.word_counts(entries, stop_words), "word").select("word", "n", "rank")
    return write_ranked(ranked, f"{out}/word_list")


# ---------------------------------------------------------------- shared steps


def ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    """Tag every line once, write it partitioned by status, and count statuses.

    Bad lines also get a ``quarantine`` table with what identifies them, value
    and status. Returns the ok entries read from the written table, so later
    steps never parse again.
    """
    ids = [c for c in ("line_id", "source_file") if c in lines.columns][:1]
    tagged = L.tag_lines(lines.select(*ids, "value")).select(
        *ids, "artist", "title", "flag",
        F.when(F.col("status") != OK, F.col("raw")).alias("raw"),
        "status",
    )
    table = write_table(tagged, f"{out}/lines", partition_by=["status"])
    counts = write_table(table.groupBy("status").agg(F.count(F.lit(1)).alias("n")),
                         f"{out}/status_counts")
    # At most one row per status.
    for row in counts.collect():
        log.info("lines with status %s: %d", row["status"], row["n"])
    bad = table.where(F.col("status") != OK).select(*ids, F.col("raw").alias("value"), "status")
    write_table(bad, f"{out}/quarantine")
    return table.where(F.col("status") == OK).select(*ids, "artist", "title", "flag")


def report_from_entries(entries: DataFrame, out: str, k: int = 15,
                        stop_words=STOP_WORDS) -> DataFrame:
    """Compute R1 to R7 over entries with one aggregate pass and write them."""
    report = R.chart_report(entries, k, stop_words)
    return write_table(report.coalesce(1), out, sort_within=["section", "rank"])


def write_ranked(ranked: DataFrame, out: str) -> DataFrame:
    """Write a ranked list so that its files, read in order, follow the rank."""
    # rank_all leaves partition i holding ranks before those of partition i + 1,
    # so a sort inside each partition orders the files without another shuffle.
    return write_table(ranked, out, sort_within=["rank"])


# ---------------------------------------------------------------- slots


def entry_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """rule, n: how many typed entries break each data rule."""
    return SL.quality_check(read_entries(spark, data_dir))


def latest_chart_positions(spark: SparkSession, data_dir: str, as_of=None,
                           out_dir: str | None = None) -> DataFrame:
    """The current chart: one row per slot, the latest delivered version winning.

    Loads before ``as_of`` (default: halfway between the first and the last
    load) build the current chart, which is written as a table; the loads from
    ``as_of`` on are then merged into it, which writes only the chart years that
    they touch. Returns the merged table.
    """
    entries = read_entries(spark, data_dir)
    if as_of is None:
        span = entries.agg(
            ((F.unix_micros(F.min("loaded_at").cast("timestamp"))
              + F.unix_micros(F.max("loaded_at").cast("timestamp"))) / 2).cast("long")
        )
        cutoff = F.timestamp_micros(span.scalar()).cast("timestamp_ntz")
    else:
        cutoff = F.lit(as_of).cast("timestamp_ntz")
    out = out_dir or new_run_dir(spark, "latest_chart_positions")
    chart = YearlyTable(spark, f"{out}/chart", SL.latest_per_slot(entries.where(F.col("loaded_at") < cutoff)))
    return chart.merge(entries.where(F.col("loaded_at") >= cutoff), SL.merge_latest)


# ---------------------------------------------------------------- sketches


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_titles: distinct titles estimated with a HyperLogLog sketch."""
    return K.approx_distinct_titles(read_entries(spark, data_dir))


def approx_distinct_titles_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """artist, n_titles: each artist's distinct titles, estimated per artist."""
    return K.approx_distinct_titles_per_artist(read_entries(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_tokens: distinct title tokens estimated with a HyperLogLog sketch."""
    return K.approx_vocabulary_size(read_entries(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """word, n: the most frequent non-stop words from a frequent-items sketch."""
    return K.approx_top_words(read_entries(spark, data_dir), k)


# ---------------------------------------------------------------- graph and model


def artist_title_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """artist, component, size: artist families linked through shared titles."""
    return G.artist_components(read_entries(spark, data_dir))


def hit_classifier_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_id, p_hit: hit chance of entries from 2021 on, learned from earlier weeks."""
    return H.hit_probabilities(read_entries(spark, data_dir))


def hit_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """auc, n_train, n_test: how well the hit classifier ranks the later weeks."""
    return H.quality(read_entries(spark, data_dir))


def legacy_printout(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """source_file, section, rank, key, value: the rankings that the legacy program
    printed for each delivered file, failure placeholders and parser messages
    included; a file with a flag that is not a digit printed nothing."""
    return P.printed_rankings(read_lines(spark, data_dir), k)


# ---------------------------------------------------------------- runs and deliveries


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """chart_code, artist, title, first_week, last_week, weeks: each stretch of
    consecutive chart weeks a song held on the current chart."""
    return RU.chart_runs(SL.latest_per_slot(read_entries(spark, data_dir)))


def artist_number_one_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """chart_code, artist, hit_weeks, longest_run on the current chart."""
    return RU.artist_number_one_runs(SL.latest_per_slot(read_entries(spark, data_dir)))


def resent_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resent file with its original and whether their lines are identical."""
    return DL.resent_file_check(read_lines(spark, data_dir))

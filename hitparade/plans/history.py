"""Whole jobs that keep and publish the chart over time.

Each takes the session and the folder that holds the tables, writes its tables
under ``out_dir`` (by default a new folder in the session's shared folder) and
returns the final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.operators import (
    bursts,
    exports,
    forecast,
    longevity,
    phrases,
    similar_names,
    slots,
    songs,
    strength,
)
from hitparade.operators import history as H
from hitparade.plans.chart_table import YearlyTable
from hitparade.plans.workspace import new_run_dir, write_table
from hitparade.sources.tables import read_entries, read_lines
from hitparade.sources.text_files import write_text_files


def merged_chart_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One chart history from delivered lines and typed entries, the latest delivery winning.

    Writes ``placed_lines``, ``quarantine`` (lines without a slot: line_id and
    value) and ``history``: first that of the lines, into which the entries are
    then merged. Only the years of the entries are written again.
    """
    out = out_dir or new_run_dir(spark, "merged_chart_history")
    placed = write_table(H.place_lines(read_lines(spark, data_dir)), f"{out}/placed_lines")
    rejected = placed.where("chart_week is null")
    write_table(rejected.select(F.col("delivery_id").alias("line_id"), "value"), f"{out}/quarantine")
    from_lines = placed.where("chart_week is not null").select(*H.DELIVERY)
    history = YearlyTable(spark, f"{out}/history", H.latest_delivery(from_lines))
    later = H.entry_deliveries(read_entries(spark, data_dir))
    return history.merge(later, lambda old, new: H.latest_delivery(old.unionByName(new))).drop("delivery_id")


def song_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per song of the merged history, however it was spelled."""
    out = out_dir or new_run_dir(spark, "song_catalogue")
    history = merged_chart_history(spark, data_dir, f"{out}/history")
    return write_table(songs.song_catalogue(history), f"{out}/catalogue")


def weekly_chart_movement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every week's current chart with last week's position, peak, weeks on chart and movement."""
    out = out_dir or new_run_dir(spark, "weekly_chart_movement")
    return write_table(H.weekly_movement(slots.latest_per_slot(read_entries(spark, data_dir))), f"{out}/movement")


def chart_slot_versions(spark: SparkSession, data_dir: str, as_of: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Every version of each chart slot with its time of validity.

    With ``as_of`` (a time as text) the loads before it are written first and
    the later ones merged into that table, year by year; otherwise the middle of
    the load times divides them.
    """
    out = out_dir or new_run_dir(spark, "chart_slot_versions")
    entries = read_entries(spark, data_dir)
    micros = [F.unix_micros(f("loaded_at").cast("timestamp")) for f in (F.min, F.max)]
    middle = F.timestamp_micros(entries.agg(((micros[0] + micros[1]) / 2).cast("long")).scalar())
    cutoff = (middle if as_of is None else F.lit(as_of)).cast("timestamp_ntz")
    is_early = F.coalesce(F.col("loaded_at") < cutoff, F.lit(False))
    versions = YearlyTable(spark, f"{out}/versions", H.slot_versions(entries.where(is_early)))
    return versions.merge(entries.where(~is_early), H.merge_versions)


def word_hit_odds_within_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words and how much they go with number ones among songs of the same artist."""
    return songs.word_hit_odds(read_entries(spark, data_dir))


def year_end_charts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each chart's songs of a year, ranked by the points of their weekly positions."""
    out = out_dir or new_run_dir(spark, "year_end_charts")
    history = merged_chart_history(spark, data_dir, f"{out}/history")
    return write_table(songs.year_end_charts(history), f"{out}/year_end")


def export_chart_text_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current chart of the typed feed as text files, one for each chart week.

    Writes ``files`` (a folder with one text file for each source_file), ``left_out``
    (entries that no line can carry) and ``lines``, the table that is returned.
    """
    out = out_dir or new_run_dir(spark, "export_chart_text_files")
    chart = slots.latest_per_slot(read_entries(spark, data_dir))
    lines = write_table(exports.chart_lines_of(chart), f"{out}/entries")
    write_table(lines.where("value is null").drop("value", "source_file"), f"{out}/left_out")
    numbered = write_table(exports.numbered_lines(lines.where("value is not null")), f"{out}/lines")
    write_text_files(numbered, f"{out}/files")
    return numbered


def time_to_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a song stays on its chart beyond any number of weeks."""
    return longevity.exit_estimate(slots.latest_per_slot(read_entries(spark, data_dir)))


def weeks_on_chart_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantiles of songs' weeks on each chart and on all together, from one small summary per chart."""
    out = out_dir or new_run_dir(spark, "weeks_on_chart_quantiles")
    chart = slots.latest_per_slot(read_entries(spark, data_dir))
    return longevity.weeks_quantiles(write_table(longevity.weeks_summaries(chart), f"{out}/summaries"))


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a title word charted far more often than usual."""
    return bursts.word_bursts(slots.latest_per_slot(read_entries(spark, data_dir)))


def misspelled_artists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Artist names of both feeds that are probably misspellings of a more frequent one."""
    out = out_dir or new_run_dir(spark, "misspelled_artists")
    return similar_names.misspelled_artists(merged_chart_history(spark, data_dir, f"{out}/history"))


def title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of words that at least one in two hundred song titles share."""
    return phrases.title_phrases(read_entries(spark, data_dir))


def artist_strength_across_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All artists on one scale, by whom they outranked each week."""
    return strength.artist_strengths(slots.latest_per_slot(read_entries(spark, data_dir)))


def next_week_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charting song's expected position a week later, from its own history."""
    return forecast.next_week_positions(slots.latest_per_slot(read_entries(spark, data_dir)))

"""Parsing delivered chart lines into entries.

A *lines* DataFrame has a string column ``value`` (one physical line) and any
identifying columns, such as ``line_id`` and ``source_file``, which the
operators carry along. Parsing is a projection of Java regular expressions,
so it runs inside whole-stage code generation and scales with the number of
input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.grammar import (
    BAD_FLAG, FAILURE_ARTIST, MALFORMED, OK, OK_LINE_PATTERN, flag_char, line_status, parsed_fields,
    status_of_flag,
)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('ok', 'malformed' or 'bad_flag'), ``artist``,
    ``title`` and ``flag`` (null unless ok) and ``raw``, the value unchanged."""
    # The flag character gets its own projection: status and flag both use it,
    # and the pattern then runs once for it per line.
    flagged = lines.select("*", flag_char("value").alias("_flag"))
    tagged = flagged.select("*", status_of_flag("_flag").alias("status"))
    return tagged.select(
        *[c for c in lines.columns if c != "value"],
        "status",
        *parsed_fields("value", "status", "_flag"),
        F.col("value").alias("raw"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Entries of the ok lines only; other lines are dropped."""
    fields = [F.regexp_extract("value", OK_LINE_PATTERN, i) for i in (1, 2, 3)]
    return lines.where(F.col("value").rlike(OK_LINE_PATTERN)).select(
        *[c for c in lines.columns if c != "value"],
        fields[0].alias("artist"), fields[1].alias("title"), fields[2].cast("int").alias("flag"),
    )


def parse_lines_keep_failures(lines: DataFrame) -> DataFrame:
    """One entry per line; a line that is not ok becomes the placeholder
    ``('Failure: ', <status>, -1)``, the way the legacy report records failures."""
    tagged = tag_lines(lines)
    ok = F.col("status") == OK
    return tagged.select(
        *[c for c in tagged.columns if c not in ("status", "artist", "title", "flag", "raw")],
        F.when(ok, F.col("artist")).otherwise(F.lit(FAILURE_ARTIST)).alias("artist"),
        F.when(ok, F.col("title")).otherwise(F.col("status")).alias("title"),
        F.when(ok, F.col("flag")).otherwise(F.lit(-1)).alias("flag"),
    )


STRICT_ERROR_PREFIX = "chart line is not ok"


def parse_lines_strict(lines: DataFrame, id_column: str | None = None) -> DataFrame:
    """Entries of all lines, failing the job at the first line that is not ok.

    The check is part of the same projection that produces the entries, so a
    clean input is read once; the error names the line's status, text and
    ``id_column`` (by default its id, or its file if lines have no id).
    """
    id_column = id_column or next((c for c in ("line_id", "source_file") if c in lines.columns), None)
    place = F.lit("") if id_column is None else F.concat(
        F.lit(f"{id_column}="), F.coalesce(F.col(id_column).cast("string"), F.lit("null")), F.lit(" ")
    )
    tagged = tag_lines(lines)
    ok = F.col("status") == OK
    failure = F.raise_error(
        F.concat(
            F.lit(STRICT_ERROR_PREFIX + ": "), place,
            F.lit("status="), F.col("status"),
            F.lit(" value="), F.col("raw"),
        )
    )
    checked = tagged.select(
        "*", F.when(ok, F.lit(True)).otherwise(failure).alias("_checked")
    )
    return checked.where(F.col("_checked")).drop("status", "raw", "_checked")


ON_MALFORMED = ("drop", "keep", "fail")


def parse_entries(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Entries of the lines, with a policy for lines that are not ok.

    ``drop`` leaves them out, ``keep`` turns each into the placeholder
    ``('Failure: ', <status>, -1)`` and ``fail`` makes the job fail at the
    first one.
    """
    if on_malformed == "drop":
        return parse_lines(lines)
    if on_malformed == "keep":
        return parse_lines_keep_failures(lines)
    if on_malformed == "fail":
        return parse_lines_strict(lines)
    raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")


def bad_lines(tagged: DataFrame) -> DataFrame:
    """The quarantine view of tagged lines: the lines that are not ok."""
    return tagged.where(F.col("status").isin(MALFORMED, BAD_FLAG))


def line_status_summary(lines: DataFrame, by: str = "source_file") -> DataFrame:
    """Lines per file and status; statuses a file does not have get no row."""
    return (
        lines.select(by, line_status("value").alias("status"))
        .groupBy(by, "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )

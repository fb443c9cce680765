"""The rankings that the legacy console program printed, for every delivered file.

The program read one file a run, with a sequence of parsers for each line:
prefix, quoted artist, comma, quoted title, comma, one flag character, each
after any white space. A line that failed became the entry
``("Failure: ", <parser message>, -1)`` and was counted like any other: its
placeholder in the artist rankings, its message words in the word counts. A
flag that is not a digit ended the run before anything was printed.

Here every file is a group of one job. The rankings are the library's own,
computed for all files at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.grammar import BAD_FLAG, FAILURE_ARTIST, MALFORMED, OK
from hitparade.functions.text import is_stop_word
from hitparade.operators import stats as S
from hitparade.operators.lines import tag_lines
from hitparade.operators.ranking import rank_all_per_group
from hitparade.operators.reports import chart_report_from_stats
from hitparade.plans.workspace import new_run_dir, write_table

# The parts of a line in order: what matches each, and what the parser's message calls it.
PREFIX = (r"(?>[^']*[^\\D],)", r"string matching regex `([^']*)([^\\D])(,)'")
QUOTED = (r"'[^']*'", "string matching regex `(')([^']*)(')'")
COMMA = (",", "`,'")
FLAG = (r"[^\\D]", r"string matching regex `[^\\D]'")
PARTS = (PREFIX, QUOTED, COMMA, QUOTED, COMMA, FLAG)


#: As many parts as match from the start of a line, with the white space after them.
READ_PATTERN = r"^\s*+" + "".join(rf"(?:{pattern}\s*+" for pattern, _ in PARTS[:-1]) + ")?+" * (len(PARTS) - 1)


def parser_message(value: Column, read: Column) -> Column:
    """What the parser says about a malformed line: the part it expected and what stands there.

    ``read`` is the text that the parser had read by then (``READ_PATTERN``).
    Quotes and a last comma tell how many parts that was: a quoted field brings
    two quotes, and each of the other parts ends in a comma. The prefix may hold
    one quote, which doesn't count.
    """
    quotes = F.length(read) - F.length(F.replace(read, F.lit("'")))
    parts_read = quotes - quotes % 2 + read.rlike(r",\s*+\z").cast("int")
    expected = F.get(F.array(*[F.lit(name) for _, name in PARTS]), parts_read)
    rest = F.substring(value, F.length(read) + 1, F.lit(1))
    found = F.when(rest == "", "end of source").otherwise(F.concat(F.lit("`"), rest, F.lit("'")))
    return F.concat(expected, F.lit(" expected but "), found, F.lit(" found"))


def legacy_entries(lines: DataFrame) -> DataFrame:
    """Every line with its status and the entry it became: a placeholder if it is malformed."""
    ok = F.col("status") == OK
    # A projection of its own, so that the pattern runs once for a malformed line.
    read = F.when(F.col("status") == MALFORMED, F.regexp_extract("raw", READ_PATTERN, 0))
    tagged = tag_lines(lines).withColumn("_read", read)
    return tagged.select(
        *[c for c in lines.columns if c != "value"], "status",
        F.when(ok, F.col("artist")).otherwise(FAILURE_ARTIST).alias("artist"),
        F.when(ok, F.col("title")).otherwise(parser_message(F.col("raw"), F.col("_read"))).alias("title"),
        F.when(ok, F.col("flag")).otherwise(-1).alias("flag"),
    )


def printed_rankings(lines: DataFrame, k: int = 15) -> DataFrame:
    """source_file, section, rank, key and value of everything that was printed.

    ``lines`` has source_file and value. R0 is the whole word list, R1 to R7
    are the top ``k`` of the chart report. ``value`` is the count in R0 to R3 and
    the percentage in the others, NaN for 0 / 0. A file with a flag that is not a
    digit has no rows.
    """
    file = ("source_file",)
    entries = legacy_entries(lines.select(*file, "value"))
    ended = entries.where(F.col("status") == BAD_FLAG).select(*file).distinct()
    # Parquet packs the repeated file names, which a checkpoint would write out for every key.
    stats = write_table(S.key_stats(entries.join(ended, list(file), "left_anti"), by=file),
                        new_run_dir(lines.sparkSession, "printed_rankings"))

    words = S.of_kind(stats, S.TOKEN, "key", file).where(~is_stop_word("key")).drop("n_hits")
    word_list = rank_all_per_group(words, "source_file", "key").select(
        *file, F.lit("R0").alias("section"), "rank", "key", F.col("n").cast("double").alias("value"))
    value = F.when(F.col("section").isin("R1", "R2", "R3"), F.col("n").cast("double")).otherwise(
        F.coalesce("pct", F.lit(float("nan"))))
    report = chart_report_from_stats(stats, k, by=file).select(
        *file, "section", F.col("rank").cast("bigint").alias("rank"), "key", value.alias("value"))
    return word_list.unionByName(report)

"""The grammar of one delivered chart line, as Spark column expressions.

A well-formed line is ``<prefix>,'<artist>','<title>',<flag>``. The prefix is
one or more characters ending in a comma (its last character before the comma
may be anything but a backslash or ``D``), the two quoted fields may be empty
or hold commas but never a quote, and the flag is a single character. White
space before each token is skipped, white space inside the quotes is kept, and
anything after the flag character is ignored. The prefix and the white space
never give back what they matched, which the pattern states with an atomic
group and possessive quantifiers.

A line that matches with an ASCII digit as its flag is ``ok``; one that matches
with any other flag character is ``bad_flag``; one that does not match at all
is ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitparade.functions.columns import as_column

# Java regular expression for one chart line. ``[^\\D]`` means "neither a
# backslash nor the letter D", not "a digit". Groups: 1 artist, 2 title,
# 3 the flag character.
LINE_PATTERN = (
    r"^\s*+(?>[^']*[^\\D],)\s*+'([^']*)'\s*+,\s*+'([^']*)'\s*+,\s*+([^\\D])"
)

#: The same for lines whose flag is a digit. No part of the pattern can match in two ways, so
#: the captured fields are the same as well.
OK_LINE_PATTERN = LINE_PATTERN.replace(r"([^\\D])", "([0-9])")

OK = "ok"
MALFORMED = "malformed"
BAD_FLAG = "bad_flag"
STATUSES = (OK, MALFORMED, BAD_FLAG)

# Placeholder artist that the keep-failures policy gives every line that is
# not ok (note the trailing space).
FAILURE_ARTIST = "Failure: "


def flag_char(value) -> Column:
    """The captured flag character, or '' when the line does not match."""
    return F.regexp_extract(as_column(value), LINE_PATTERN, 3)


def status_of_flag(flag) -> Column:
    """'ok', 'malformed' or 'bad_flag' from a line's captured flag character."""
    ch = as_column(flag)
    # The flag is exactly one character, and only '0' to '9' fall between
    # '0' and '9' in byte order, so no pattern is needed for the digit test.
    return (
        F.when(ch == "", F.lit(MALFORMED))
        .when((ch >= F.lit("0")) & (ch <= F.lit("9")), F.lit(OK))
        .otherwise(F.lit(BAD_FLAG))
    )


def line_status(value) -> Column:
    """'ok', 'malformed' or 'bad_flag' for one line."""
    return status_of_flag(flag_char(value))


def parsed_fields(value, status, flag=None) -> list[Column]:
    """artist, title and flag columns; null unless the status is ok.

    ``flag`` may name an already captured flag character, so the pattern is
    not matched again for it.
    """
    v = as_column(value)
    ok = as_column(status) == OK
    ch = flag_char(v) if flag is None else as_column(flag)
    return [
        F.when(ok, F.regexp_extract(v, LINE_PATTERN, 1)).alias("artist"),
        F.when(ok, F.regexp_extract(v, LINE_PATTERN, 2)).alias("title"),
        F.when(ok, ch.cast("int")).alias("flag"),
    ]

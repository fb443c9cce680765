"""Column expressions for chart titles: punctuation stripping, word splitting
and the word-membership form of a title.

Every function here takes and returns a :class:`pyspark.sql.Column` built only
from Spark's own expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitparade.functions.columns import as_column

# The built-in stop list: the empty token and these 17 upper-case words,
# matched exactly and case-sensitively.
STOP_WORDS: tuple[str, ...] = (
    "",
    "THE", "YOU", "I", "A", "ME", "TO", "OF", "MY", "IN",
    "AND", "ON", "IT", "YOUR", "BE", "IS", "FOR", "I*M",
)

# The 29 ASCII punctuation characters that cleaning deletes: all of them but
# '.', '|' and '*', i.e.  ! " # $ % & ' ( ) + , - / : ; < = > ? @ [ \ ] ^ _ ` { } ~
PUNCTUATION_CLASS = r"[\x21-\x29\x2B-\x2D\x2F\x3A-\x40\x5B-\x60\x7B\x7D\x7E]"

# Characters that a Java-style trim removes from both ends: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def clean(title) -> Column:
    """Delete the 29 punctuation characters; nothing takes their place.

    Case, letters, digits, white space and non-ASCII characters stay, so
    ``'Rock & Roll '`` becomes ``'Rock  Roll '``. A null title stays null.
    """
    return F.regexp_replace(as_column(title), PUNCTUATION_CLASS, "")


def words(text) -> Column:
    """Split text at single spaces the way Java's ``String.split(" ")`` does.

    An empty string gives one empty token, a non-empty string of spaces gives
    none, and otherwise trailing spaces are dropped while leading and doubled
    spaces leave empty tokens. Tabs and other white space are ordinary
    characters. A null input gives null, which explodes to no rows.
    """
    s = as_column(text)
    trimmed = F.rtrim(s)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def java_trim(text) -> Column:
    """Remove every leading and trailing character at or below U+0020."""
    return F.trim(as_column(text), F.lit(CONTROL_AND_SPACE))


def member_title(title) -> Column:
    """Title as word membership sees it: commas deleted, trimmed, then cleaned."""
    return clean(java_trim(F.regexp_replace(as_column(title), ",", "")))


def title_words(title) -> Column:
    """Tokens that title word counts use: ``words(clean(title))``."""
    return words(clean(title))


def member_words(title) -> Column:
    """Tokens that word membership uses: ``words(member_title(title))``."""
    return words(member_title(title))


def is_stop_word(word, stop_words=STOP_WORDS) -> Column:
    """True when the word is in the stop list (exact, case-sensitive)."""
    return as_column(word).isin(list(stop_words))


def only_hits(flag) -> Column:
    """The filter for hits: plain, so that it reaches the table scan."""
    return as_column(flag) == 1


def is_hit(flag) -> Column:
    """A hit is an entry whose flag is exactly 1; a null flag is not a hit."""
    return F.coalesce(as_column(flag) == 1, F.lit(False))

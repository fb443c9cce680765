"""Web captures checked against domain lists as they stood when the page was fetched.

A block list changes: domains are added, taken off and added again. Whether a
capture was allowed depends on the list of its day, not today's. The dated list
entries become validity intervals, and an as-of join finds the entries that
were active on the day of each capture, for the host and all its parent
domains.

The verdict depends on host and day alone, so captures are first reduced to the
distinct pairs of those. A host with a third of all captures costs one pair a day.
A list of up to half a million intervals goes to the captures, so that parents such
as "com", which nearly all hosts share, are compared where they arise and never
gathered. With a longer list both sides are moved, and Spark splits the parents
that are too frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.plans.workspace import checkpointed

#: No domain name has more parts.
MAX_LABELS = 127
#: Intervals that are sent to every executor at most, at about 100 bytes each.
SENT_INTERVALS = 500_000


def host_of(url: Column) -> Column:
    """The host of a URL in lower case without a last dot, or null if there is none."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*+@)?([^/?#:]*+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and its parent domains, longest first."""
    labels = F.reverse(F.slice(F.reverse(F.split(host, r"\.")), 1, MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, category, valid_from and valid_to (exclusive, null while it lasts).

    ``entries`` has domain, category, entry_date and listed (true: added,
    false: taken off). Entries of one day for the same domain and category
    count as one, and an addition wins. Entries with a null are left out.
    """
    daily = (
        entries.select(F.lower(F.trim("domain")).alias("domain"), "category", "entry_date", "listed")
        .dropna().groupBy("domain", "category", "entry_date").agg(F.bool_or("listed").alias("listed"))
    )
    # One row a day at most, so no domain can fill a partition.
    following = F.lead("entry_date").over(Window.partitionBy("domain", "category").orderBy("entry_date"))
    return (
        daily.withColumn("valid_to", following).where("listed")
        .select("domain", "category", F.col("entry_date").alias("valid_from"), "valid_to")
    )


def check_captures(captures: DataFrame, entries: DataFrame, sent_intervals: int = SENT_INTERVALS) -> DataFrame:
    """page_id, host, fetched_on, blocked, domain, category and listed_since per capture.

    ``captures`` has page_id, url and fetched_on. Of several active entries the
    one for the longest domain is named, then the first category by name. A
    capture without a host or day matches nothing and is not blocked. Repeated
    rows come back as often as they went in, other columns are ignored, and
    with an empty list nothing is blocked.
    """
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), F.col("fetched_on").cast("date"))
    days = pages.select("host", "fetched_on").dropna().distinct()
    intervals = checkpointed(validity_intervals(entries))
    if intervals.count() <= sent_intervals:
        intervals = F.broadcast(intervals)
    active = (
        days.withColumn("domain", F.explode(domains_of(F.col("host"))))
        .join(intervals, "domain")
        .where("fetched_on >= valid_from and (valid_to is null or fetched_on < valid_to)")
        .groupBy("host", "fetched_on")
        .agg(F.min(F.struct((-F.length("domain")).alias("size"), "category", "domain", "valid_from")).alias("entry"))
    )
    return pages.join(active, ["host", "fetched_on"], "left").select(
        "page_id", "host", "fetched_on", F.col("entry").isNotNull().alias("blocked"),
        "entry.domain", "entry.category", F.col("entry.valid_from").alias("listed_since"),
    )

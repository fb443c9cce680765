"""Removal of passages that an earlier document already has.

A passage counts as repeated if a window of 13 words in it also starts in a
document with a smaller doc_id. Comparing all windows of the corpus would move
more data than the corpus itself, so windows are compared level by level. A
long window can only repeat if the shorter ones inside it do: the first level
looks at windows of 7 words, and only those found in several documents are
extended to about twice that length, until the full length is reached or no
candidate is left.

Below the full length one short window speaks for each long one: the one with the
least hash inside it. Equal windows have equal speakers, and neighbours mostly
share theirs, so a quarter of the positions is enough to lose none.

Only hashes and doc_ids meet, and each level moves them once. Windows that very many
documents hold, such as those of a licence, would fill a partition. A bounded sample
tells which these are; they stay spread out, and their first documents are found
with a small aggregate instead. A window that the sample missed only takes longer.
Exact copies of an earlier text lose everything, so their windows are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.words import kept_text, word_hashes
from hitparade.plans.workspace import checkpointed

WINDOW_WORDS = 13
#: Shorter windows repeat by chance too often to rule anything out.
SHORTEST = 7
#: About how many documents are searched for common windows, and in how many of them one must be.
SAMPLE_DOCS = 10_000
COMMON_DOCS = 100
#: Common windows at most. Any others are treated like rare ones.
MAX_COMMON = 50_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SENT_ROWS = 1 << 18


def levels(window: int) -> list[int]:
    """The window lengths to compare, each at most twice the one before."""
    found = [window]
    while found[0] >= 2 * SHORTEST - 1:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= _BASE
        total += words[i : i + count]
    return total * _BASE


def speakers(words: np.ndarray, window: int, length: int) -> np.ndarray:
    """For every window, the least hash of the windows of ``length`` words inside it."""
    count = max(0, len(words) - window + 1)
    hashes = _window_hashes(words, length)
    least = hashes[:count].copy()
    for i in range(1, window - length + 1):
        np.minimum(least, hashes[i : i + count], out=least)
    return least.view(np.int64)


def _candidates(texts: DataFrame, window: int, length: int, shorter: int | None, common: np.ndarray) -> DataFrame:
    """doc_id, window and apart: the hashes to compare at this level.

    After the first level ``texts`` has ``repeated``, the document's hashes of
    ``shorter`` windows that other documents have too. ``apart`` differs between
    the documents of a common window and is 0 for all others.
    """

    def found(row) -> np.ndarray:
        words = word_hashes(row.text)
        here = speakers(words, window, length)
        if shorter:
            here = here[np.isin(speakers(words, window, shorter), row.repeated)]
        return np.unique(here)

    def frame(ids: list, hashes: list[np.ndarray]) -> pd.DataFrame:
        row = np.repeat(np.arange(len(ids)), list(map(len, hashes)))
        windows = np.concatenate(hashes)
        apart = np.where(np.isin(windows, common), np.random.default_rng(len(windows)).integers(1, 1 << 62, len(ids))[row], 0)
        return pd.DataFrame({"doc_id": pd.Series(ids).to_numpy()[row], "window": windows, "apart": apart})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, hashes, size = [], [], 0
        for batch in batches:
            for row in batch.itertuples():
                ids.append(row.doc_id)
                hashes.append(found(row))
                size += len(hashes[-1])
                if size >= _SENT_ROWS:
                    yield frame(ids, hashes)
                    ids, hashes, size = [], [], 0
        if ids:
            yield frame(ids, hashes)

    return texts.mapInPandas(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, window long, apart long")


def _common_windows(known: DataFrame, window: int, length: int) -> np.ndarray:
    """The windows that at least one in a hundred documents of a sample have."""
    share = SAMPLE_DOCS / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(1_000_000)) < share * 1_000_000)
    counted = (
        _candidates(sample, window, length, None, np.zeros(0, np.int64)).groupBy("window")
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COMMON_DOCS).orderBy(F.desc("n")).limit(MAX_COMMON)
    )
    return np.array([r["window"] for r in counted.collect()], np.int64)


def _copies(known: DataFrame) -> DataFrame:
    """``copy``: the doc_ids of which every text is also that of a smaller doc_id."""
    code = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")]
    codes = known.select("doc_id", *code)
    first = codes.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    return (
        codes.join(first, ["a", "b"]).groupBy(F.col("doc_id").alias("copy"))
        .agg(F.bool_and(F.col("doc_id") > F.col("first")).alias("all_later")).where("all_later").select("copy")
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text: every document without the passages of earlier ones.

    A word goes if some window of ``window`` words around it also starts in a
    document with a smaller doc_id; what that document itself loses doesn't
    matter. ``text`` holds the words that stay, joined by single spaces. A null
    or blank text has no words and gives an empty one. Rows that share a doc_id
    count as one document and never repeat each other. Rows without a doc_id
    lose nothing and take nothing from others. Other columns are ignored, and an
    empty table gives an empty result.
    """
    usable = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    known, others = (docs.where(x).select("doc_id", "text") for x in (usable, ~usable))

    copies = checkpointed(_copies(known))
    same = Window.partitionBy("window", "apart")
    documents = F.collect_list("window").alias("repeated")

    texts, shorter = known, None
    for length in levels(window)[:-1]:
        windows = _candidates(texts, window, length, shorter, _common_windows(known, window, length))
        several = (F.col("apart") != 0) | (F.min("doc_id").over(same) < F.max("doc_id").over(same))
        repeated = checkpointed(
            windows.select("doc_id", "window", several.alias("several")).where("several")
            .join(copies, F.col("doc_id") == F.col("copy"), "left_anti")
            .groupBy(F.col("doc_id").alias("of")).agg(documents))
        texts, shorter = known.join(repeated.hint("shuffle_hash"), F.col("doc_id") == F.col("of")), length

    windows = _candidates(texts, window, window, shorter, _common_windows(known, window, window))
    # At most MAX_COMMON rows.
    first_of_common = windows.where("apart != 0").groupBy("window").agg(F.min("doc_id").alias("first_of_common"))
    later = (
        windows.select("*", F.min("doc_id").over(same).alias("first"))
        .join(F.broadcast(first_of_common), "window", "left")
        .where(F.col("doc_id") > F.coalesce("first_of_common", "first"))
        .select(F.col("doc_id").alias("of"), "window")
        # A copy has an empty list.
        .unionByName(copies.select(F.col("copy").alias("of"), F.lit(None).cast("long").alias("window")))
        .groupBy("of").agg(documents)
    )

    def shortened(text: str | None, repeated: np.ndarray | None) -> tuple[int, int, str]:
        if repeated is None or not len(repeated):
            kept = kept_text(text)
            size = kept.count(" ") + 1 if kept else 0
            return (size, 0, kept) if repeated is None or size < window else (size, size, "")
        words = word_hashes(text)
        starts = np.flatnonzero(np.isin(speakers(words, window, window), repeated))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + window] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        return len(words), len(words) - int(keep.sum()), kept_text(text, keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                rows = map(shortened, part["text"], part["repeated"])
                found = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"], index=part.index)
                found.insert(0, "doc_id", part["doc_id"])
                yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both joins with the texts take the same rows and columns, so Spark moves the texts once.
    marked = known.join(later.hint("shuffle_hash"), F.col("doc_id") == F.col("of"), "left").drop("of")
    return (
        marked.unionByName(others, allowMissingColumns=True)
        .mapInPandas(run, f"doc_id {kind}, n_words long, n_removed long, text string")
    )

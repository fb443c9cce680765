"""Groups of words that differ in one letter, each led by its most frequent spelling.

Near words are found by dynamic programming over sorted lists. To compare a word
with a list, the edit matrix is filled letter by letter of the list's words. Sorted
neighbours share a prefix, and with it all rows of the matrix up to there, so each
row is filled once for a whole stretch of the list. Only the three cells around
the diagonal can hold at most one edit. When none of them does, the rest of that
stretch is skipped: its shared prefix is already too far off.

A list that every word is compared with must not be the whole vocabulary. One edit
leaves the first or the second half of a word as it was, so there is a list for each
first half, holding the second halves of its words, and the other way round. A half
that very many words share gets lists for the halves of the remaining part,
until every list is short enough for one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.plans.workspace import checkpointed

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times more frequent a word's usual form must be.
FORM_RATIO = 10
#: Longer lists are split as long as more than one letter is open.
LIST_WORDS = 20_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and word for every unbroken run of Latin letters in the texts.

    Only A to Z are lower-cased. Runs of fewer than ``min_letters`` are left
    out; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", _UPPER, _UPPER.lower()).alias("word"))


def _halved(lists: DataFrame) -> DataFrame:
    """Each row twice: with the first half of its open letters fixed, and with the second.

    ``head`` and ``tail`` are the numbers of letters fixed at both ends, ``open`` is
    the number between them in the shorter words of the list.
    """
    half = F.floor(F.col("open") / 2).cast("int")
    rest = F.col("open") - half

    def fixed(head: Column, tail: Column, left: Column) -> Column:
        return F.struct(head.alias("head"), tail.alias("tail"), left.alias("open"))

    options = F.array(fixed(F.col("head") + half, F.col("tail"), rest), fixed(F.col("head"), F.col("tail") + rest, half))
    halved = lists.select("word", "n", F.explode(options).alias("o")).select("word", "n", "o.*")
    start = F.expr("substring(word, 1, head)")
    end = F.expr("substring(word, length(word) - tail + 1, tail)")
    return halved.select("*", F.concat_ws(" ", "open", "head", "tail", F.concat(start, end)).alias("list"))


def near_in_lists(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words in one list that are exactly one edit apart, both ways round.

    ``rows`` has ``list``, the open letters ``middle`` and ``open``, sorted by list and middle.
    """
    size = len(rows)
    letters = np.frombuffer("".join(rows["middle"]).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = rows["middle"].str.len().to_numpy(np.int64)
    offsets = np.cumsum(lengths) - lengths

    def letter(row: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letter at a place, or 0 outside the word."""
        inside = (place >= 0) & (place < lengths[row])
        return np.where(inside, letters[np.where(inside, offsets[row] + place, 0)] if len(letters) else 0, 0)

    heads = np.flatnonzero(np.concatenate(([True], rows["list"].to_numpy()[1:] != rows["list"].to_numpy()[:-1])))
    sizes = np.diff(np.append(heads, size))
    word = np.arange(size)
    low, high = np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)
    # Cells of the edit matrix one left of, on and one right of the diagonal; 2 stands for more than one edit.
    cells = np.repeat(np.array([[2], [0], [1]], np.int8), size, axis=1)
    alike = np.setdiff1d(word, heads)  # rows that share the letters so far with the row before
    found = [np.zeros((2, 0), np.int64)]
    depth = 0
    while True:
        # The range's first word may end here.
        ended = lengths[low] == depth
        beyond = lengths[word] - depth
        edits = np.where(np.abs(beyond) <= 1, cells[np.clip(beyond, -1, 1) + 1, np.arange(len(word))], 2)
        hit = ended & (edits == 1)
        found.append(np.stack((word[hit], low[hit])))
        low = low + ended
        # A range that holds the word alone has no other to find.
        go = (low < high) & ~((high - low == 1) & (low == word)) & (cells.min(axis=0) <= 1)
        word, low, high, cells = word[go], low[go], high[go], cells[:, go]
        if not len(word):
            break
        # Cut every range where the next letter changes.
        changes = letter(alike, depth) != letter(alike - 1, depth)
        cuts, alike = alike[changes], alike[~changes]
        first, last = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high, "left")
        parts = last - first + 1
        state = np.repeat(np.arange(len(word)), parts)
        nth = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts)
        padded = np.append(cuts, size)
        starts = np.where(nth == 0, low[state], padded[np.minimum(first[state] + nth - 1, len(cuts))])
        ends = np.where(nth == parts[state] - 1, high[state], padded[np.minimum(first[state] + nth, len(cuts))])
        word, low, high, old = word[state], starts, ends, cells[:, state]
        # The next row of the matrix.
        here = letter(low, depth)
        cells = np.full_like(old, 2)
        for k in range(3):
            place = depth + k - 1
            best = old[k] + ((letter(word, place) != here) | (place < 0))
            if k < 2:
                best = np.minimum(best, old[k + 1] + 1)
            if k > 0:
                best = np.minimum(best, cells[k - 1] + 1)
            cells[k] = np.where(lengths[word] > place, np.minimum(best, 2), 2)
        if depth == 0:
            cells[0] = 1  # the list's first letter against none
        depth += 1
    word, near = np.concatenate(found, axis=1)
    # Two longer words of a list are the shorter ones of another.
    shorter = np.minimum(lengths[word], lengths[near]) == rows["open"].to_numpy()[word]
    return word[shorter], near[shorter]


def _near_words(words: DataFrame, list_words: int) -> DataFrame:
    """word, near and near_n: all pairs of words one edit apart, both ways round."""
    # A word's partner may have as many letters, one more or one fewer.
    lengths = F.array(F.length("word"), F.length("word") - 1)
    lists = _halved(words.select("word", "n", F.lit(0).alias("head"), F.lit(0).alias("tail"), F.explode(lengths).alias("open")))
    short = []
    while True:
        # At most one list in list_words rows can be long, so their names are few.
        long_lists = checkpointed(
            lists.where("open > 1").groupBy("list").agg(F.count(F.lit(1)).alias("size"))
            .where(F.col("size") > list_words).select("list"))
        if long_lists.isEmpty():
            break
        short.append(lists.join(F.broadcast(long_lists), "list", "left_anti"))
        lists = _halved(lists.join(F.broadcast(long_lists), "list", "left_semi"))
    lists = reduce(DataFrame.unionByName, short, lists)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        word, near = near_in_lists(rows)
        names, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"word": names[word], "near": names[near], "near_n": counts[near]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            names = batch["list"].to_numpy()
            last = int(np.argmax(names == names[-1]))
            if last or (waiting and waiting[-1]["list"].iloc[-1] != names[0]):
                yield compared(pd.concat([*waiting, batch.iloc[:last]], ignore_index=True))
                waiting = []
            waiting.append(batch.iloc[last:])
        if waiting:
            yield compared(pd.concat(waiting, ignore_index=True))

    middle = F.expr("substring(word, head + 1, length(word) - head - tail)").alias("middle")
    return (
        lists.select("list", middle, "open", "word", "n")
        .repartition("list").sortWithinPartitions("list", "middle")
        .mapInPandas(run, "word string, near string, near_n long").distinct()
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain of forms that starts at each word."""
    heads = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        # Every round doubles the part of the chain that is behind.
        onward = heads.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(heads.join(onward, "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            return heads
        heads = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   list_words: int = LIST_WORDS) -> DataFrame:
    """word, n, n_near, form, form_n and root for every word of the vocabulary.

    ``words`` has a row for each occurrence of a ``word``. The vocabulary are
    those with at least ``min_letters`` letters and ``min_count`` occurrences
    (``n``). ``n_near`` counts the words one inserted, deleted or replaced letter
    away. ``form`` is the most frequent of them (the smallest in code-point
    order if several are) if it occurs ten times as often as the word, else
    null. ``root`` is where the forms lead from word to word, the word itself
    if it has none. Null words are ignored, and an empty table gives an empty result.
    """
    vocabulary = checkpointed(
        words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = _near_words(vocabulary, list_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.order") >= FORM_RATIO * F.col("n")
    forms = checkpointed(
        vocabulary.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.order")).alias("form_n")))
    return forms.join(_roots(forms.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))

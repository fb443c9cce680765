"""Stretches of text that repeat themselves, such as one phrase fifty times over.

A *run* is a stretch of words with period ``q`` (words ``q`` apart are equal)
that holds the period at least four times and can't be made longer. Two equal
neighbouring stretches are a *square*; every run contains one.

Words are appended from left to right. For each power of two ``b``, every
completed block of ``2 * b`` words that starts at a multiple of ``b`` has a
catcher, which waits for the block to come again ``b`` to ``2 * b - 1`` words
after its start. One comparison per appended word and power of two does that:
the suffix of ``2 * b`` words that ends there against the one block that has
it in its reach. What is caught is a square; it is extended to both sides, and
goes on growing with the words appended later, until its run ends. Squares
inside a run that is already known belong to it.

A run of four periods always has such a block inside. Blocks are compared by
hash first and word by word when a square is extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hitparade.llm.batches import slices
from hitparade.llm.words import kept_text, word_hashes

MIN_PERIODS = 4
MIN_WORDS = 6
_BASE = 0x9E3779B97F4A7C15
_APPENDED = 1 << 12  # words appended at a time


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start of both."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        different = np.flatnonzero(a[at:end] != b[at:end])
        if len(different):
            return at + int(different[0])
        at, step = end, 2 * step
    return size


def _caught(sums: np.ndarray, powers: np.ndarray, b: int, old: int, new: int) -> np.ndarray:
    """Starts of the suffixes, completed by words ``old`` to ``new``, that repeat the block in reach."""
    first, last = max(b, old - 2 * b + 1), new - 2 * b + 1
    if first >= last:
        return np.zeros(0, np.int64)
    suffix = np.arange(first, last)
    blocks = np.arange(first // b - 1, (last - 1) // b) * b
    block = suffix // b - (first // b)
    of_block = (sums[blocks + 2 * b] - sums[blocks])[block]
    of_suffix = sums[first + 2 * b : last + 2 * b] - sums[first:last]
    return suffix[of_suffix == of_block * powers[suffix - blocks[block]]]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs in a sequence of word hashes, by start and then period."""
    size = len(words)
    powers = np.full(max(min(size, _APPENDED), size // 2) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    done: list[tuple[int, int, int]] = []
    growing: list[tuple[int, int, int]] = []
    for old in range(0, size, _APPENDED):
        new = min(old + _APPENDED, size)
        scale = np.uint64(pow(_BASE, old, 1 << 64))
        sums[old + 1 : new + 1] = sums[old] + np.cumsum(words[old:new] * powers[: new - old] * scale, dtype=np.uint64)
        runs = [(a, end + _common(words[end:new], words[end - p : new - p]), p) for a, end, p in growing]
        b = 1
        while MIN_PERIODS * b <= new:
            caught = _caught(sums, powers, b, old, new)
            known = iter([r for r in runs if r[2] < 2 * b])  # longer periods can hold other runs
            while len(caught):
                run = next(known, None)
                if run is None:
                    at = int(caught[0])
                    start = (at // b - 1) * b
                    p = at - start
                    left = _common(words[:start][::-1], words[p:at][::-1])
                    run = (start - left, at + _common(words[start : new - p], words[at:new]), p)
                    caught = caught[1:]
                    if run[1] - run[0] < 2 * p:
                        continue  # equal hashes of different words
                    runs.append(run)
                caught = caught[((caught // b - 1) * b < run[0]) | (caught + 2 * b > run[1])]
            b *= 2
        growing = [r for r in runs if r[1] == new]
        done += [r for r in runs if r[1] < new]
    return sorted(
        Run(a, end - a, p) for a, end, p in done + growing if end - a >= max(MIN_WORDS, MIN_PERIODS * p)
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and text: every document with each run cut down to its first period.

    ``runs`` is an array of (start, length, period) in words numbered from 0, by
    start and then period; it is empty if there is none. ``text`` holds the words
    that stay, joined by single spaces. A null or blank text has no words and
    gives an empty one. Repeated rows are treated one by one, other columns are
    ignored, and an empty table gives an empty result.
    """

    def collapsed(text: str | None) -> tuple[int, list[dict], str]:
        words = word_hashes(text)
        runs = find_runs(words)
        keep = np.ones(len(words), bool) if runs else None
        for start, length, period in runs:
            keep[start + period : start + length] = False
        return len(words), [r._asdict() for r in runs], kept_text(text, keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = pd.DataFrame(map(collapsed, batch["text"]), columns=["n_words", "runs", "text"], index=batch.index)
            found.insert(0, "doc_id", batch["doc_id"])
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_words long, runs {spans}, text string")

"""Repetitive stretches, repeated passages and spelling variants, each against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hitparade.llm import jobs, repeated_passages, spelling_variants, word_runs
from hitparade.llm.words import kept_text, word_hashes

MADE_UP_LETTERS = "abcdefgh"


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by trying all periods at all places."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = words[start : end + period]
            shortest = all(inside[q:] != inside[:-q] for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and shortest:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


@pytest.mark.parametrize("appended", [1, 5, 4096])
def test_runs_are_those_of_a_full_search(monkeypatch, appended):
    monkeypatch.setattr(word_runs, "_APPENDED", appended)
    rng = random.Random(appended)
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 6)):
            unit = [rng.randint(0, 2) for _ in range(rng.randint(1, 9))]
            words += (unit * 8)[: rng.randint(1, 60)]
        hashes = np.array(words, np.uint64) * np.uint64(0x1234567890ABCDEF)
        assert [tuple(r) for r in word_runs.find_runs(hashes)] == all_runs(words)


def test_very_long_runs_take_little_time():
    assert word_runs.find_runs(np.ones(2_000_000, np.uint64)) == [(0, 2_000_000, 1)]


def test_runs_are_cut_down_to_one_period(spark):
    docs = spark.createDataFrame([(1, "so we go " * 5 + "home no no no no no no"), (2, "no run here"), (3, None)],
                                 "doc_id long, text string")
    cut = {r["doc_id"]: (r["n_words"], len(r["runs"]), r["text"]) for r in word_runs.collapse_runs(docs).collect()}
    assert cut == {1: (22, 2, "so we go home no"), 2: (3, 0, "no run here"), 3: (0, 0, "")}
    told = {r["doc_id"]: tuple(r)[1:6] for r in jobs.describe_runs(docs).collect()}
    assert told == {1: (2, 16, 6, 1, 6000), 2: (0, *[None] * 4), 3: (0, *[None] * 4)}


def passages_removed(docs: list[tuple], window: int) -> dict:
    first = {}
    for doc_id, text in docs:
        words = text.split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    kept = {}
    for doc_id, text in docs:
        words, gone = text.split(), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        kept[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


@pytest.mark.parametrize("window, common", [(3, 100), (13, 100), (13, 2), (30, 4)])
def test_passages_are_those_of_a_full_comparison(spark, monkeypatch, window, common):
    monkeypatch.setattr(repeated_passages, "COMMON_DOCS", common)
    rng = random.Random(window)
    docs = []
    for doc_id in range(50):
        words = [rng.choice(MADE_UP_LETTERS) + rng.choice(MADE_UP_LETTERS) for _ in range(rng.choice([0, 5, 13, 14, 60, 150]))]
        if docs and rng.random() < 0.7:
            source = rng.choice(docs)[1].split()
            start = rng.randint(0, len(source))
            words[len(words) // 2 : len(words) // 2] = source[start : start + rng.choice([12, 13, 20, 60])]
        docs.append((doc_id, rng.choice(docs)[1] if docs and rng.random() < 0.1 else " ".join(words)))
    rng.shuffle(docs)
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), window)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == passages_removed(docs, window)


def one_edit(a: str, b: str) -> bool:
    shifted = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in shifted if len(a) == len(b) + 1 else len(b) == len(a) + 1 and one_edit(b, a)


@pytest.mark.parametrize("alphabet, list_words", [("ab", 20_000), (MADE_UP_LETTERS, 20_000), ("abc", 4)])
def test_forms_are_those_of_comparing_all_words(spark, alphabet, list_words):
    rng = random.Random(len(alphabet))
    words = []
    for _ in range(150):
        word = "".join(rng.choice(alphabet) for _ in range(rng.randint(3, 10)))
        words += [word] * rng.choice([1, 5, 60, 700])
        for _ in range(3):
            i = rng.randrange(len(word))
            words += [word[:i] + rng.choice(["", rng.choice(alphabet), word[i] + rng.choice(alphabet)]) + word[i + 1 :]] * 2
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling_variants.spelling_forms(
        spark.createDataFrame([(w,) for w in words] + [(None,)], "word string"), min_letters=3, list_words=list_words)
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert got == {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_letter_runs_keep_the_case_of_accented_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCLAIRS x2 Ordinary-LETTERS short"), (2, None)], "doc_id long, text string")
    assert [r["word"] for r in spelling_variants.letter_runs(docs).collect()] == ["Éclairs", "ordinary", "letters"]


def test_odd_documents(spark, odd_docs, no_docs):
    for job in (word_runs.collapse_runs, repeated_passages.drop_repeated_passages):
        found = job(odd_docs).collect()
        assert len(found) == odd_docs.count()
        # Only ASCII white space separates words.
        assert sorted(r["n_words"] for r in found) == sorted(
            len((r["text"] or "").encode("utf-8").split()) for r in odd_docs.collect())
        assert job(no_docs).collect() == []
    assert spelling_variants.spelling_forms(spelling_variants.letter_runs(no_docs)).collect() == []
    assert spelling_variants.spelling_forms(spelling_variants.letter_runs(odd_docs)).count() >= 0


def test_long_texts_are_read_in_pieces():
    text = "one two  three\n" * 200_000
    assert len(word_hashes(text)) == 600_000
    assert len(set(word_hashes(text).tolist())) == 3
    keep = np.tile([True, False, True], 200_000)
    assert kept_text(text, keep) == " ".join(["one three"] * 200_000)

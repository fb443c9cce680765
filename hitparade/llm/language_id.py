"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the
product of its letters' vectors, each first rotated by the letter's place, so
that "the" and "eth" differ. A text's profile is the sum of its n-gram vectors,
a language's prototype the sum of its training texts' unit profiles, and a text
has the language whose prototype is closest by cosine. Random vectors of a thousand
dimensions are nearly orthogonal, so profiles of a fixed size keep the n-gram
statistics of any alphabet.

Training reads a bounded sample of labelled documents per language; prediction
reads every document once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import slices

DIMENSIONS = 1024
NGRAM = 3
#: Training documents used per language at most, on average.
DOCS_PER_LANGUAGE = 10_000
UNKNOWN = "und"
_DENSE = 1 << 22  # n-gram codes up to here are counted in a plain array
_BLOCK_GRAMS = 1 << 13  # n-gram vectors in memory at a time, of 4 KB each
_SLICE_CHARS = 1 << 20
_SLICE_DOCS = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1 << 13)
def _letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng([11, code_point]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def profiles(texts: list[str]) -> np.ndarray:
    """One row per text: the summed vectors of its n-grams; zero if it has no letter.

    Text is lower-cased, and everything between two words counts as one gap.
    """
    lowered = [f" {t.lower()} " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    doc = np.repeat(np.arange(len(texts)), sizes)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[np.cumsum(sizes) - sizes] = True
    symbols, doc = np.where(letter, points, 32)[keep], doc[keep]
    alphabet = np.flatnonzero(np.bincount(symbols))
    place = np.zeros(alphabet[-1] + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    symbols = place[symbols]
    n = len(symbols) - NGRAM + 1
    if n < 1:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = np.zeros(n, np.int64)
    for i in range(NGRAM):
        codes = codes * len(alphabet) + symbols[i : n + i]
    inside = doc[:n] == doc[NGRAM - 1 :]
    codes, doc = codes[inside], doc[:n][inside]
    if len(alphabet) ** NGRAM <= _DENSE:
        seen = np.bincount(codes, minlength=1) > 0
        grams, column = np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]
    else:
        grams, column = np.unique(codes, return_inverse=True)
    letters = np.stack([_letter_vector(int(c)) for c in alphabet])
    rolled = [np.roll(letters, i, axis=1) for i in range(NGRAM)]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(grams), _BLOCK_GRAMS):
        rest = grams[first : first + _BLOCK_GRAMS]
        size = len(rest)
        here = slice(None) if size == len(grams) else (column >= first) & (column < first + size)
        counts = np.bincount(doc[here] * size + column[here] - first, minlength=len(texts) * size)
        bound = np.ones((size, DIMENSIONS), np.float32)
        for turned in rolled:
            rest, last = np.divmod(rest, len(alphabet))
            bound *= turned[last]
        total += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return total


def _slices(texts: list[str]) -> Iterator[slice]:
    """Stretches of ``texts`` of limited size."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > _SLICE_CHARS or i - start >= _SLICE_DOCS):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def unit_profiles(texts: list[str]) -> np.ndarray:
    """Profiles of length 1, or 0 for texts without a letter.

    A text of more than a million characters is the sum of its pieces.
    """
    pieces = [(i, t[at : at + _SLICE_CHARS]) for i, t in enumerate(texts) for at in range(0, len(t) or 1, _SLICE_CHARS)]
    found, parts = np.zeros((len(texts), DIMENSIONS), np.float32), [part for _, part in pieces]
    for s in _slices(parts):
        np.add.at(found, [i for i, _ in pieces[s]], profiles(parts[s]))
    size = np.linalg.norm(found, axis=1, keepdims=True)
    return found / np.where(size, size, 1)


def fit_prototypes(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The unit prototype of every language in ``labelled`` (doc_id, text, lang).

    Rows without a text or a language are left out. A language with more than
    ``docs_per_language`` documents is learnt from a sample of about that many,
    chosen by a hash of doc_id.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    shares = {r["lang"]: min(1.0, docs_per_language / r["docs"]) for r in sizes.collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), 1_000_000) < share * 1_000_000)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = unit_profiles(batch["text"].tolist())
            for lang, rows in batch.groupby("lang").indices.items():
                total = found[rows].sum(axis=0, dtype=np.float64)
                yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    parts = sample.select("text", "lang").mapInPandas(run, "lang string, place int, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    found = {}
    for lang, rows in sums.groupby("lang"):
        vector = rows.sort_values("place")["value"].to_numpy()
        if size := np.linalg.norm(vector):
            found[lang] = (vector / size).astype(np.float32)
    return found


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, at least 0) for every document.

    A null text, a text without a letter and, if there are no prototypes, any
    text is ``und`` with score 0. Equal cosines go to the first language by
    name. Repeated rows are predicted one by one, other columns are ignored,
    and an empty table gives an empty result.
    """
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    table = np.stack([*(prototypes[x] for x in names[:-1]), np.zeros(DIMENSIONS, np.float32)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = unit_profiles([t or "" for t in batch["text"]])
            cosines = found @ table.T
            if len(names) > 1:
                cosines[found.any(axis=1), -1] = -2
            best = cosines.argmax(axis=1)
            empty = ~found.any(axis=1)
            best[empty] = len(names) - 1
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")

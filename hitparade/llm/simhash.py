"""Near-duplicate documents by SimHash, found through pivot distance tables.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
the hashes of its word shingles have it set. Documents whose fingerprints
differ in few bits are near copies, and chains of near copies form a class.

Finding close fingerprints without comparing all pairs uses distances to fixed
reference fingerprints (pivots), computed once per fingerprint:

* The Hamming distance obeys the triangle inequality, so two fingerprints
  within ``d`` bits have distances to *every* pivot that differ by at most
  ``d``. A pair whose largest difference is greater is thrown out unseen.
* Cut the 64 bits into ``d + 2`` blocks. Two fingerprints within ``d`` bits
  agree on at least two blocks, so their distances to the pivots measured over
  those blocks alone are *equal*. These distances form the join key, one key
  for each choice of two blocks, and no close pair can be missed.

Survivors are verified by counting the differing bits. Equal fingerprints are
merged before the join, so exact copies cost nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import slices
from hitparade.operators.graph import connected_components
from hitparade.plans.workspace import checkpointed

HASH_SEED = 42
PIVOTS = 10
_BLOCK = 1 << 16  # shingles hashed at a time, so that one long text needs little memory


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of one text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text shorter than a shingle counts as one shingle.
    """
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(words))
    if len(starts) < shingle_words:
        starts, ends = starts[:1], ends[-1:]
    else:
        starts, ends = starts[: len(starts) - shingle_words + 1], ends[shingle_words - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist())
        hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            prints = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint long")


def _pivots() -> list[int]:
    """Fixed pseudo-random reference fingerprints, as signed longs."""
    return [int(x) for x in np.random.default_rng(7).integers(-(2**63), 2**63, PIVOTS, np.int64)]


def _mask(blocks: tuple[int, ...], of: int) -> int:
    """A signed long with the bits of the given blocks set."""
    bits = sum(1 << i for i in range(64) if i * of // 64 in blocks)
    return bits - (1 << 64) if bits >> 63 else bits


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    value = F.col("fingerprint")
    of = max_bits + 2
    pivots = _pivots()

    def key(blocks: tuple[int, ...]) -> Column:
        # Six bits hold a distance over half of the bits; ten of them fill a long.
        masked = value.bitwiseAND(F.lit(_mask(blocks, of)))
        parts = [_distance(masked, F.lit(p & _mask(blocks, of))).cast("long") for p in pivots]
        return reduce(lambda have, d: F.shiftleft(have, 6).bitwiseOR(d), parts)

    keys = F.array(*[F.struct(F.lit(n).alias("choice"), key(b).alias("key"))
                     for n, b in enumerate(combinations(range(of), 2))])
    table = prints.select(
        value, *[_distance(value, F.lit(p)).cast("byte").alias(f"d{i}") for i, p in enumerate(pivots)],
        F.explode(keys).alias("k"),
    ).select("*", "k.choice", "k.key").drop("k")
    left, right = table.alias("l"), table.alias("r")
    near = reduce(
        lambda x, y: x & y,
        [F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) <= max_bits for i in range(len(pivots))],
    )
    return (
        left.join(
            right,
            (F.col("l.choice") == F.col("r.choice")) & (F.col("l.key") == F.col("r.key"))
            & (F.col("l.fingerprint") < F.col("r.fingerprint")) & near
            & (_distance(F.col("l.fingerprint"), F.col("r.fingerprint")) <= max_bits),
        )
        .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id of the class) per document.

    Null and empty texts, and texts of white space, have fingerprint 0 and are
    linked like any other. Repeated rows come back as often as they went in. A
    row whose doc_id is null is returned, but names its class only if the class
    has no other. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    pairs = close_pairs(distinct.select("fingerprint"), max_bits)
    linked = connected_components(pairs).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    heads = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(heads, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each class.

    Rows that share the kept doc_id count as one document and stay together. A
    document without a doc_id stays only if nothing in its class has one.
    """
    classes = near_duplicate_classes(docs, shingle_words, max_bits)
    kept = (
        classes.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("kept_id")).distinct()
    )
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")

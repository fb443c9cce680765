"""Removal of lines that repeat an earlier line of the corpus, up to one word.

Two lines are the same when they are equal or one word was replaced, inserted
or left out. Such lines share a *deletion variant*: the line with one word
taken out. Variants are emitted as hashed keys; lines with an equal key are
joined to the earliest of them, and the edit distance of the two is verified. The
earliest line is the one with the smallest doc_id, then line number.

Three things keep the number of variants small without losing a match:

* Exact repeats are merged first, whatever the length of the line.
* One edit leaves the first or the last half of a line as it was. Only lines
  that share a half with another line can have a partner and get variants.
* A variant's hash is put together from running sums over the line's word
  hashes, so all variants of a line take time in proportion to its length.

A key for a replaced word includes its place. All lines under one key then
differ from each other in that word alone, and linking each to the earliest is
enough: pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hitparade.llm.batches import slices
from hitparade.plans.workspace import checkpointed

#: In shorter lines one other word makes another line, so only exact repeats of them count.
MIN_LINE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _hash(words: list[bytes], seed: int) -> int:
    return _signed(xxhash.xxh64_intdigest(b" ".join(words), seed))


def _lines(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split(b"\n")


def line_words(line: str) -> list[bytes]:
    """The words of a line in lower case."""
    return _lines(line)[0].split()


def half_keys(words: list[bytes]) -> set[int]:
    """Hashes of the halves of which at least one survives any single edit.

    A partner may be one word shorter, so both possible halves are named. Keys of
    first halves are even, those of last halves odd.
    """
    sizes = {len(words) // 2, (len(words) - 1) // 2}
    return {_hash(part, end) & ~1 | end for n in sizes for end, part in enumerate((words[:n], words[-n:]))}


def deletion_keys(words: list[bytes], same_start: bool = True, same_end: bool = True) -> tuple[np.ndarray, ...]:
    """Keys that two different lines share exactly if one edit turns one into the other.

    Three arrays: for each place the edit can have, the rest with the place (a
    replaced word) and the rest alone (a word too many); and the line itself (a
    word missing).
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)))
    rest = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    place = np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    replaced = (rest ^ place) * np.uint64(_BASE) + np.uint64(len(words))
    half = (len(words) - 1) // 2
    places = slice(0 if same_end else half, None if same_start else len(words) - half)
    return tuple(x.view(np.int64) for x in (replaced[places], rest[places], sums[-1:]))


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word was replaced, inserted or left out."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """line (a hash of its words), first (doc_id and line_no of the earliest), size and halves."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = [
                (doc_id, number, _hash(words, 2), len(words),
                 list(half_keys(words)) if len(words) >= MIN_LINE_WORDS else [])
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for number, words in enumerate(map(bytes.split, _lines(text)))
                if words
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "line_no", "line", "size", "halves"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.mapInPandas(run, f"doc_id {kind}, line_no int, line long, size int, halves array<long>")
    return lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.max("size").alias("size"),
        F.any_value("halves").alias("halves"),
    )


def _with_possible_partner(lines: DataFrame) -> DataFrame:
    """The lines that share a half with another line: doc_id, line_no and what is known of the edit.

    If only the first half is shared, the edit lies in the rest, and the other way
    round; if all partners have as many words, a word can only have been replaced.
    """
    halves = lines.select("line", "size", F.explode("halves").alias("half"))
    shared = (
        halves.groupBy("half")
        .agg(F.min("line").alias("a"), F.max("line").alias("b"), (F.min("size") < F.max("size")).alias("uneven"))
        .where("a != b").select("half", "uneven")
    )
    partnered = halves.join(shared, "half").groupBy("line").agg(
        F.bool_or(F.col("half") % 2 == 0).alias("same_start"), F.bool_or(F.col("half") % 2 != 0).alias("same_end"),
        F.bool_or("uneven").alias("uneven"),
    )
    return lines.join(partnered, "line").select("first.*", "same_start", "same_end", "uneven")


def _texts_of(whole: DataFrame, places: DataFrame, id_at: int, text_at: int) -> DataFrame:
    """The lines that ``places`` names, with their text as line_text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = [
                (doc_id, w["line_no"], lines[w["line_no"]], w["same_start"], w["same_end"], w["uneven"])
                for doc_id, text, wanted_lines in zip(batch[f"c{id_at}"], batch[f"c{text_at}"], batch["wanted"])
                for lines in [text.split("\n")] for w in wanted_lines if w["line_no"] < len(lines)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "line_no", "line_text", *known])

    kind = places.schema["doc_id"].dataType.simpleString()
    known = ["same_start", "same_end", "uneven"]
    wanted = places.groupBy(F.col("doc_id").alias("wanted_id")).agg(
        F.collect_list(F.struct("line_no", *known)).alias("wanted"))
    return (
        whole.join(wanted.hint("shuffle_hash"), F.col(f"c{id_at}") == F.col("wanted_id"))
        .mapInPandas(run, f"doc_id {kind}, line_no int, line_text string, " + ", ".join(f"{k} boolean" for k in known))
        .dropDuplicates(["doc_id", "line_no"])
    )


def _near_repeats(lines: DataFrame) -> DataFrame:
    """doc_id and line_no of the lines within one edit of an earlier one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            known = zip(batch["line_text"], batch["same_start"], batch["same_end"], batch["uneven"])
            keys = [deletion_keys(line_words(t), a, b)[: 3 if uneven else 1] for t, a, b, uneven in known]
            sizes = [sum(map(len, k)) for k in keys]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].repeat(sizes), "line_no": batch["line_no"].repeat(sizes),
                "variant": np.concatenate([np.zeros(0, np.int64), *(part for k in keys for part in k)]),
                # 0: a replaced word, 1: the rest without one word, 2: the line itself
                "role": np.concatenate([np.zeros(0, np.int8), *(
                    np.full(len(part), role, np.int8) for k in keys for role, part in enumerate(k))]),
            })

    kind = lines.schema["doc_id"].dataType.simpleString()
    variants = lines.mapInPandas(run, f"doc_id {kind}, line_no int, variant long, role byte").select(
        "variant", "role", F.struct("doc_id", "line_no").alias("at")
    )
    # A line is compared with the earliest under its key in the role that completes its own.
    earliest = variants.groupBy("variant", "role").agg(F.min("at").alias("earlier"))
    partner = F.when(F.col("role") == 0, 0).otherwise(3 - F.col("role")).cast("byte")
    links = (
        variants.join(earliest.select("variant", partner.alias("role"), "earlier"), ["variant", "role"])
        .where("earlier < at").select("at", "earlier").distinct()
    )

    @pandas_udf("boolean")
    def same(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(line_words(x), line_words(y)) for x, y in zip(a, b)], dtype=bool)

    text = lines.select(F.struct("doc_id", "line_no").alias("at"), "line_text")
    return (
        links.join(text, "at")
        .join(text.select(F.col("at").alias("earlier"), F.col("line_text").alias("earlier_text")), "earlier")
        .where(same("line_text", "earlier_text")).select("at.*").distinct()
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier line of the corpus.

    Lines of fewer than five words go only if they repeat exactly, apart from case
    and white space. Blank lines stay. A document that loses all lines with words
    goes as a whole. Documents with a null or blank text, or without a doc_id, are returned as they are. Rows
    that share a doc_id count as one document and keep the same lines. All
    columns are returned; an empty table gives an empty result.
    """
    id_at, text_at = map(docs.columns.index, ("doc_id", "text"))
    # Numbered names can't clash with those used here.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    doc_id, text = F.col(f"c{id_at}"), F.col(f"c{text_at}")
    usable = doc_id.isNotNull() & text.isNotNull()
    whole = numbered.where(usable)

    lines = checkpointed(_distinct_lines(whole.select(doc_id.alias("doc_id"), text.alias("text"))))
    places = checkpointed(_with_possible_partner(lines))
    # The documents are joined twice, for the texts of candidate lines and for the lines
    # that stay. Both joins are in one query and take the same columns, dealt out by the
    # same key, so Spark moves the texts between executors once and reads them twice.
    repeats = _near_repeats(_texts_of(whole, places, id_at, text_at))
    kept = (
        lines.select("first.*").join(repeats, ["doc_id", "line_no"], "left_anti")
        .groupBy(F.col("doc_id").alias("kept_id")).agg(F.collect_list("line_no").alias("numbers"))
    )

    @pandas_udf("string")
    def rebuilt(text: pd.Series, numbers: pd.Series) -> pd.Series:
        """The remaining text, or null if the document goes."""
        out = []
        for t, stay in zip(text, numbers):
            stay, lines = set(() if stay is None else stay), t.split("\n")
            left = [x for n, x in enumerate(lines) if n in stay or not x.encode("utf-8", "surrogatepass").strip()]
            out.append("\n".join(left) if stay or len(left) == len(lines) else None)
        return pd.Series(out, dtype=object)

    shortened = (
        whole.join(kept.hint("shuffle_hash"), doc_id == F.col("kept_id"), "left")
        .withColumn("left", rebuilt(text, "numbers")).where("left is not null")
        .select(*[F.col("left" if i == text_at else c).alias(c) for i, c in enumerate(numbered.columns)])
    )
    return shortened.unionByName(numbered.where(~usable)).toDF(*docs.columns)

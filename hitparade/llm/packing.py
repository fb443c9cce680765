"""Packing of tokenised documents into fixed-length training sequences.

A document's token ids are followed by one separator id. Documents longer than
a sequence are cut into full sequences and a remainder. The pieces are then
dealt into randomised groups of documents, and each group packs its own pieces
by first-fit decreasing: longest piece first, each into the first sequence with
room for it. A tournament tree over the free space of the open sequences finds
that sequence in logarithmic time.

Only piece lengths and checksums travel between executors, never the tokens.
Groups hold a fixed number of documents on average, so their number grows with
the corpus and the work of one group does not.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitparade.llm.batches import slices

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 8192
SEPARATOR_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
#: How the vocabulary's makers split a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def load_encoding(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary in ``folder``; one per Python worker."""
    with open(os.path.join(folder, VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(
        VOCABULARY, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@lru_cache(maxsize=1)
def load_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary in its slower form, which takes any text."""
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text, without a separator."""
    try:
        return load_encoding(folder).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:  # a stretch of a million spaces or line breaks is too much for its word pattern
        return np.array(load_tokenizer(folder).encode(text, add_special_tokens=False).ids, "<u4")


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens and, on request, ids.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit
    numbers. A null or empty text is the separator alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text or "", tokenizer_dir), np.uint32(SEPARATOR_ID))
                for start in range(0, len(ids), length):
                    part = ids[start : start + length]
                    row = (doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                    rows.append((*row, part.astype(np.int32)) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInPandas(run, schema + ", ids array<int>" * with_ids)


class FreeSpace:
    """A tournament tree over bins: every inner node holds its bins' largest free space."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room: its number, and the space free before."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        free = self.most[node]
        self.most[node] = free - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found, free


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the bin it goes to and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = FreeSpace(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i], free = tree.take(int(lengths[i]))
        offsets[i] = capacity - free
    return bins, offsets


def pack(pieces: DataFrame, n_docs: int, length: int = SEQUENCE_TOKENS,
         group_docs: int = GROUP_DOCUMENTS) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place of each piece in its sequence.

    ``n_docs`` is the size of the corpus; it sets the number of groups.
    """
    groups = max(1, -(-n_docs // group_docs))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        group["sequence_id"] = (group.pop("pack_group").to_numpy(np.int64) << 32) + bins
        group["offset"] = offsets
        return group

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    # The checksum spreads documents that share an id, or have none, over the groups as well.
    dealt = F.pmod(F.xxhash64("doc_id", "doc_tokens", F.when(F.col("doc_id").isNull(), F.col("ids_crc32"))), groups)
    return (
        pieces.withColumn("pack_group", dealt)
        .groupBy("pack_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS,
                   group_docs: int = GROUP_DOCUMENTS) -> DataFrame:
    """All documents as pieces with their places in sequences of at most ``length`` tokens.

    Every document yields at least one piece, those with a null or empty text
    too; repeated rows are packed as often as they occur. Other columns of
    ``docs`` are ignored. An empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_dir, length), docs.count(), length, group_docs)


def packed_sequences(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS,
                     group_docs: int = GROUP_DOCUMENTS) -> DataFrame:
    """The sequences themselves: sequence_id, doc_ids and ids, ready to be written as training rows.

    Every row of ``docs`` is in them, repeated ones as often as they occur; a null
    or empty text gives its end token alone. An empty table gives no sequences.
    """
    placed = pack(token_pieces(docs, tokenizer_dir, length, with_ids=True), docs.count(), length, group_docs)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed.groupBy("sequence_id").agg(parts.alias("parts"))
        .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
    )

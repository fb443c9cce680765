"""Quality rules on how well a text compresses.

Ordinary prose compresses by a factor that lies in a narrow band for its
length. Repetitive text (boilerplate, word lists, generated filler) compresses
far better, and noise (encoded data, symbol soup) far worse. The rules measure
the zstandard ratio of the whole document and of fixed-size chunks, so that a
bad stretch inside a long document counts too, and hold each against limits for
its length. How narrow the band is depends on the corpus, so the limits are learnt
from documents that are known to be good. Counts of words, symbols, repeated lines
and repeated word windows complete the report.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hitparade.llm.batches import slices
from hitparade.plans.workspace import checkpointed

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """The compression ratios allowed for texts of at least ``min_bytes`` bytes."""

    min_bytes: int
    lowest: float
    highest: float


@dataclass(frozen=True)
class Limits:
    """Bands for whole documents by length, shortest first, and the band for a chunk."""

    documents: tuple[Band, ...]
    chunk: Band


CHUNK_BYTES = 4096
#: Wide limits for lengths of which no good documents are known. Short texts hardly
#: compress, as each word is new.
WIDE_LIMITS = Limits(
    (
        Band(0, 0.0, 2.5),
        Band(512, 1.25, 3.0),
        Band(2048, 1.5, 3.5),
        Band(8192, 1.7, 4.0),
        Band(65536, 1.8, 4.5),
    ),
    Band(CHUNK_BYTES, 1.5, 4.0),
)
#: Good documents that a length class needs before limits are learnt for it.
MIN_CLASS_DOCS = 20
#: Decimals of the ratios and lengths that quantiles are taken of, so that equal ones are counted together.
DECIMALS = 4
#: The shares of good documents at the limits. Noise lies far below prose, filler close above it.
LOWEST_SHARE, HIGHEST_SHARE, HIGHEST_CHUNK_SHARE = 0.002, 0.99, 0.998
#: Learnt bands for each doubling of the length, as ratios rise steadily with it.
STEPS = 8
#: A document fails when more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur twice or more, each word once."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = end = 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


def text_counts(text: str, data: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    words = data.split()  # on bytes: exactly the ASCII white space
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def base_failed(counts: tuple[int, int, int, int, int]) -> bool:
    """Whether a text with these counts has too few words, or too many of them repeated."""
    return counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]


def in_band(size: int, compressed: int, bands: tuple[Band, ...]) -> bool:
    """Whether the ratio lies in the band of the greatest length that ``size`` reaches."""
    band = next(b for b in reversed(bands) if size >= b.min_bytes)
    return band.lowest <= size / compressed <= band.highest


def chunks_of(data: bytes) -> list[bytes]:
    """Chunks of ``CHUNK_BYTES`` that cover the text; a shorter text has none.

    The last chunk is the text's final bytes, so that its end is judged too.
    """
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    return [data[i : i + CHUNK_BYTES] for i in starts]


def compression_verdict(
    data: bytes, compressor: zstandard.ZstdCompressor, limits: Limits = WIDE_LIMITS
) -> tuple[float, int, bool]:
    """The whole text's ratio, its chunks outside their band, and whether it passes."""
    if not data:
        return 0.0, 0, False
    compressed = len(compressor.compress(data))
    chunks = chunks_of(data)
    bad = sum(not in_band(CHUNK_BYTES, len(compressor.compress(chunk)), (limits.chunk,)) for chunk in chunks)
    passes = in_band(len(data), compressed, limits.documents) and bad <= MAX_BAD_CHUNKS * len(chunks)
    return len(data) / compressed, bad, passes


def judge(text: str | None, compressor: zstandard.ZstdCompressor, limits: Limits = WIDE_LIMITS) -> tuple:
    """Counts, base_failed, compression_ratio, bad_chunks and kept of one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    counts = text_counts(text, data)
    failed = base_failed(counts)
    ratio, bad, passes = compression_verdict(data, compressor, limits)
    return (*counts, failed, ratio, bad, passes and not failed)


def bands_of(figures: DataFrame) -> tuple[Band, ...]:
    """Bands for the lengths of good documents, and the wide ones for all other lengths.

    ``figures`` has octave (the length's logarithm to base 2) and ratio of every good
    document. Every length class (a doubling) with enough documents gives its median
    length and ratio; between those the expected ratio is read off a line. The limits
    lie around that line, as far away as the documents of the class reach.
    """
    classed = figures.withColumn("class", F.floor("octave"))
    # One row for each doubling of the length.
    medians = classed.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile(F.round(c, DECIMALS), 0.5).alias(c) for c in ("octave", "ratio")]
    ).where(F.col("n") >= MIN_CLASS_DOCS).orderBy("class").collect()
    if not medians:
        return WIDE_LIMITS.documents
    known, at, middle = ([r[c] for r in medians] for c in ("class", "octave", "ratio"))

    @pandas_udf("double")
    def expected_ratio(octave: pd.Series) -> pd.Series:
        return pd.Series(np.interp(octave, at, middle))

    off = F.round(F.col("ratio") - expected_ratio("octave"), DECIMALS)
    reach = classed.where(F.col("class").isin(known)).select("class", off.alias("off")).groupBy("class").agg(
        F.percentile("off", F.array(F.lit(LOWEST_SHARE), F.lit(HIGHEST_SHARE))).alias("reach")).orderBy("class").collect()
    low, high = np.transpose([r["reach"] for r in reach])
    start, end = known[0], known[-1] + 1
    learnt = []
    for step in range((end - start) * STEPS):
        place = start + (step + 0.5) / STEPS
        expected = np.interp(place, at, middle)
        learnt.append(Band(int(np.ceil(2 ** (start + step / STEPS))), float(expected + np.interp(place, at, low)),
                           float(expected + np.interp(place, at, high))))
    wide = WIDE_LIMITS.documents
    beyond = next(b for b in reversed(wide) if b.min_bytes <= 2**end)
    return (
        *[b for b in wide if b.min_bytes < 2**start], *learnt, Band(2**end, beyond.lowest, beyond.highest),
        *[b for b in wide if b.min_bytes > 2**end],
    )


def fit_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Limits learnt from all documents that ``labels`` (doc_id, quality) calls good, with quality 1.

    Lengths with too few good documents keep the wide limits. The band for a chunk
    comes from every chunk of the good documents, as every chunk is judged by it.
    Texts are measured where they lie, and only their figures are matched with the labels.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not base_failed(text_counts(text or "", data)):
                    rows.append((doc_id, np.log2(len(data)), len(data) / len(compressor.compress(data)),
                                 [CHUNK_BYTES / len(compressor.compress(chunk)) for chunk in chunks_of(data)]))
            yield pd.DataFrame(rows, columns=["doc_id", "octave", "ratio", "chunk_ratios"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    good = labels.where("quality = 1").select("doc_id").distinct()
    figures = checkpointed(
        docs.select("doc_id", "text")
        .mapInPandas(run, f"doc_id {kind}, octave double, ratio double, chunk_ratios array<double>")
        .join(good, "doc_id", "left_semi").drop("doc_id"))
    shares = F.array(F.lit(LOWEST_SHARE), F.lit(HIGHEST_CHUNK_SHARE))
    chunks = figures.select(F.explode("chunk_ratios").alias("ratio"))
    n, reach = chunks.agg(F.count("ratio"), F.percentile(F.round("ratio", DECIMALS), shares)).first()
    chunk = Band(CHUNK_BYTES, *reach) if n >= MIN_CLASS_DOCS else WIDE_LIMITS.chunk
    return Limits(bands_of(figures), chunk)


def measure(docs: DataFrame, limits: Limits = WIDE_LIMITS) -> DataFrame:
    """The counts, the compression figures and the verdict for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many of them repeated),
    compression_ratio, bad_chunks and kept. A null text counts as empty; an
    empty text fails. Repeated rows are judged one by one, other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            rows = [(doc_id, *judge(t, compressor, limits)) for doc_id, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "compression_ratio", "bad_chunks", "kept"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, compression_ratio double, bad_chunks long, kept boolean",
    )


def keep_good(docs: DataFrame, limits: Limits = WIDE_LIMITS) -> DataFrame:
    """``docs``, all columns, without the documents that ``measure`` rejects.

    Null and empty texts go, as they have too few words. Repeated rows are judged
    one by one and stay or go alike; an empty table gives an empty result.
    """

    @pandas_udf("boolean")
    def kept(text: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=3)
        return pd.Series([judge(t, compressor, limits)[-1] for t in text], dtype=bool)

    return docs.where(kept("text"))

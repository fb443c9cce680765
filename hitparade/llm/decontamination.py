"""Documents that contain benchmark passages, found with spaced seeds.

A plain n-gram match misses a passage in which every few words were replaced.
A spaced seed looks only at some of the words under it: two windows with equal
words at the selected places have equal hashes, whatever stands at the others.
The two masks below were chosen together so that any 15 words of which up to 3
were substituted still share at least one seed.

Benchmark items are indexed by the hashes at all their positions and joined
with the hashes at all positions of all documents. Around every hit the two
texts are laid side by side, and the overlap counts only if some stretch of 15
words (or the whole item, if it is shorter) agrees in at least 80 %.

Items of fewer than 15 words have masks of their own, as long as the item: cut into
two blocks more than words may differ, at least two blocks stay as they were. An item
of up to four words must occur exactly.

Everything is an expression over one scan of the documents: no text is moved
between executors. A text is split once, and its seeds are made in stretches of
some hundred words, each with enough of its neighbours to verify a hit, so that a
long text needs little more memory than its word hashes. The benchmark side is
broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.plans.workspace import checkpointed

#: 1: the word counts, 0: it is ignored. All masks have one length.
MASKS = ("110100011", "111001001")
OVERLAP_WORDS = 15
MIN_AGREEMENT_PERCENT = 80
#: Fewer agreeing words than these may be chance: such leaks are reported, but no reason to drop a document.
MIN_DROP_WORDS = 8
#: What separates words: white space, and punctuation of the ASCII, Latin, general and CJK blocks.
_BREAKS = r"\x00-/:-@\[-`{-\xBF\u2000-\u206F\u3000-\u303F"
WORD_BREAK = f"[{_BREAKS}]+"
#: Thai, Lao, Myanmar and Khmer letters, kana and Han characters: scripts without spaces, where each counts as a word.
UNSPACED = (r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
            r"\x{20000}-\x{3FFFF}])")
#: Words of benchmark text broadcast at a time, at about 50 bytes each.
BLOCK_WORDS = 1_000_000
#: Words whose seeds are made at a time.
STRETCH_WORDS = 256
_PIECE_CHARS = 1 << 16


def split_words(text: Column) -> Column:
    """A text's words in lower case; the first and the last may be empty."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.split(F.lower(spaced), WORD_BREAK)


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words in lower case. Long texts are split in pieces that end with a word."""
    pieces = F.when(F.length(text) <= _PIECE_CHARS, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{_PIECE_CHARS}}}+[^{_BREAKS}]*+"), F.lit(0)))
    hashed = F.transform(pieces, lambda p: F.transform(F.filter(split_words(p), lambda w: w != ""), lambda w: F.xxhash64(w)))
    return F.flatten(hashed)


def short_masks(length: int) -> list[tuple[int, ...]]:
    """The places that each mask for items of ``length`` words looks at."""
    blocks = length * (100 - MIN_AGREEMENT_PERCENT) // 100 + 2
    cuts = [range(length * b // blocks, length * (b + 1) // blocks) for b in range(blocks)]
    return [(*a, *b) for a, b in combinations(cuts, 2)]


def seeds(word: Callable[[int], Column], length: int = OVERLAP_WORDS) -> list[Column]:
    """A seed for each mask for items of ``length`` words or more; null where the text ends before the mask.

    ``word`` gives the word hash at a distance from the position.
    """
    if length < OVERLAP_WORDS:
        span, masks = length, short_masks(length)
    else:
        span, masks = len(MASKS[0]), [[i for i, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
    return [
        F.when(word(span - 1).isNotNull(), F.xxhash64(F.lit(length), F.lit(number), *map(word, places)))
        for number, places in enumerate(masks)
    ]


def with_seeds(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """doc_id, near, at and seed for every position and mask.

    ``docs`` has doc_id and doc_words. ``near`` are the words around the position,
    which is number ``at`` among them.
    """
    side, size = OVERLAP_WORDS - 1, F.size("doc_words")

    def stretch(start: Column) -> Column:
        first = F.greatest(start - side, F.lit(0))
        return F.struct(F.slice("doc_words", first + 1, F.lit(STRETCH_WORDS + 2 * side)).alias("near"),
                        (start - first).alias("from"))

    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(STRETCH_WORDS)))
    # The outer form keeps Spark from testing the array for emptiness first, which would split every text twice.
    cut = docs.select("doc_id", F.explode_outer(F.transform(starts, stretch)).alias("s")).select("doc_id", "s.*")
    shifted = [F.slice("near", F.col("from") + i + 1, F.lit(STRETCH_WORDS)).alias(f"w{i}") for i in range(max(lengths))]
    placed = cut.select("doc_id", "near", "from", F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "under"))
    found = F.array(*[seed for n in lengths for seed in seeds(lambda i: F.col(f"under.w{i}"), n)])
    return (
        placed.select("doc_id", "near", (F.col("from") + F.col("place")).alias("at"), F.explode(found).alias("seed"))
        .where("seed is not null")
    )


def _agreeing_words(doc: Column, item: Column, shift: Column) -> Column:
    """The most equal words in any stretch of the overlap, or null if no stretch is long enough.

    Word ``k`` of the item lies at word ``k + shift`` of the document.
    """
    first = F.greatest(F.lit(0), -shift)
    count = F.least(F.size(item), F.size(doc) - shift) - first
    equal = F.transform(
        F.sequence(first, first + count - 1),
        lambda k: (F.get(doc, k + shift) == F.get(item, k)).cast("int"),
    )
    width = F.least(F.lit(OVERLAP_WORDS), F.size(item))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), count - width + 1),
        lambda start: F.aggregate(F.slice(equal, start, width), F.lit(0), lambda a, b: a + b),
    ))
    return F.when(count >= width, best)


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, item_id and matched_words for every benchmark item found in a document.

    ``matched_words`` is the number of agreeing words in the best stretch of
    the overlap. Null and empty texts contain nothing, on either side. Items of
    any length are found; one of a few words may occur by chance, which
    ``matched_words`` tells.
    Equal items are each reported; repeated rows give one result. Other columns
    are ignored, and an empty table on either side gives an empty result.
    """
    size = F.size("item_words")
    items = checkpointed(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words")).where(size > 0)
        .groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item", F.xxhash64("item_words"))
    )
    total = items.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    # One of the lengths up to OVERLAP_WORDS, which stands for all longer items.
    length = F.least(size, F.lit(OVERLAP_WORDS))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect()) or [OVERLAP_WORDS]
    seeded = with_seeds(docs.select("doc_id", word_hashes(F.col("text")).alias("doc_words")), lengths)

    def hits(block: int) -> DataFrame:
        chosen = items.where(F.pmod("item", F.lit(blocks)) == block).select("item", "item_words")
        # A short item has seeds at its start alone, as its masks cover it.
        places = F.when(size < OVERLAP_WORDS, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), size - 1))
        placed = chosen.select("item", "item_words", F.explode(places).alias("item_at"))
        of_item = reduce(
            lambda rest, n: F.when(length == n, F.array(*seeds(lambda i: F.get("item_words", F.col("item_at") + i), n)))
            .otherwise(rest), lengths, F.array().cast("array<bigint>"))
        index = placed.select("item", "item_at", F.explode(of_item).alias("seed")).where("seed is not null")
        return (
            seeded.join(F.broadcast(index), "seed").join(F.broadcast(chosen), "item")
            .select("doc_id", "item", length.alias("needed"),
                    _agreeing_words(F.col("near"), F.col("item_words"), F.col("at") - F.col("item_at"))
                    .alias("matched_words"))
        )

    found = reduce(DataFrame.unionByName, [hits(b) for b in range(blocks)])
    return (
        found.groupBy("doc_id", "item", "needed").agg(F.max("matched_words").alias("matched_words"))
        .where(F.col("matched_words") * 100 >= F.col("needed") * MIN_AGREEMENT_PERCENT)
        .join(items.select("item", "item_ids"), "item")
        .select("doc_id", F.explode("item_ids").alias("item_id"), "matched_words")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_DROP_WORDS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage.

    Matches of fewer than ``min_words`` agreeing words are no evidence, so an item
    of a few common words drops nothing. Documents without a doc_id stay, as
    results can't name them.
    """
    leaks = find_leaks(docs, benchmark).where(F.col("matched_words") >= min_words)
    named = leaks.select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(named, docs["doc_id"] == named["leak_id"], "left_anti")

"""Packing, quality, language and toxicity of single documents."""

from __future__ import annotations

import base64
import collections
import os
import re
import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitparade.llm import compression_rules, jobs, language_id, packing, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_packing_keeps_every_id_once(documents, odd_docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    docs = odd_docs.dropna(subset=["doc_id"]).distinct().select((-1 - odd_docs["doc_id"]).alias("doc_id"), "text").union(
        documents.select("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, folder(), group_docs=50).toPandas()
    for doc_id, own in rows.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in own.sort_values("start").itertuples():
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not texts
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024
    packed = packing.pack_documents(docs, folder()).toPandas()
    assert packed["length"].sum() > 0.99 * 1024 * packed["sequence_id"].nunique()


def test_sequences_hold_their_pieces(odd_docs):
    got = packing.packed_sequences(odd_docs, folder()).collect()
    placed = packing.pack_documents(odd_docs, folder()).groupBy("sequence_id").sum("length").collect()
    assert {r["sequence_id"]: len(r["ids"]) for r in got} == {r[0]: r[1] for r in placed}


def test_a_very_long_gap_between_words_has_ids():
    text = "one" + " " * 1_100_000 + "two"
    tokenizer = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    assert packing.token_ids(text, folder()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    free, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        bin_ = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
        free[bin_:] = free[bin_:] or [100]
        expected[i] = (bin_, 100 - free[bin_])
        free[bin_] -= lengths[i]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    assert expected == {i: (b, o) for i, (b, o) in enumerate(zip(bins, offsets))}


def counts(text: str) -> tuple:
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def test_quality_counts(documents, odd_docs):
    docs = odd_docs.select("doc_id", "text").union(documents.select("doc_id", "text"))
    for r in compression_rules.measure(docs.join(docs.select("text").distinct(), "text", "left_semi")).collect():
        assert not r["kept"] or not r["base_failed"]
    got = {(r["doc_id"], *r[1:6]) for r in compression_rules.measure(docs).collect()}
    assert got == {(r["doc_id"], *counts(r["text"] or "")) for r in docs.collect()}


def test_compression_tells_prose_from_filler_and_noise(spark):
    rng = np.random.default_rng(3)
    syllables = ["ba", "lo", "ti", "ren", "sa", "mo", "ke", "vi", "dun", "par", "el", "os"]
    lexicon = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(3000)]
    prose = " ".join(rng.choice(lexicon, 900))
    filler = " ".join(f"row {i // 7} of the table is empty" for i in range(900))
    noise = " ".join("".join(chr(c) for c in rng.integers(33, 127, 12)) for _ in range(900))
    rows = [(1, prose), (2, filler), (3, noise), (4, prose[:400]), (5, prose * 1 + noise[:9000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in compression_rules.measure(docs).collect()} == {
        1: True, 2: False, 3: False, 4: True, 5: False}
    assert {r["doc_id"] for r in compression_rules.keep_good(docs).collect()} == {1, 4}


def test_a_bad_stretch_counts_wherever_it_lies():
    # Words and encoded data are made up for the test.
    rng = np.random.default_rng(6)
    lexicon = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(800)]
    prose = " ".join(rng.choice(lexicon, 2000)).encode()[:4096]
    encoded = base64.b64encode(rng.bytes(4000))[:4090]
    compressor = zstandard.ZstdCompressor(level=3)
    assert compression_rules.compression_verdict(prose, compressor)[1:] == (0, True)
    for data in (prose + encoded, encoded + prose):
        assert compression_rules.compression_verdict(data, compressor)[1:] == (1, False)


def test_learnt_limits_reject_junk_and_keep_clean_text(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    limits = compression_rules.fit_limits(docs, labels.where("doc_id % 2 = 0"))
    held = compression_rules.measure(docs, limits).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in held.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
    assert compression_rules.fit_limits(docs, labels.limit(0)) == compression_rules.WIDE_LIMITS


def test_limits_are_learnt_from_every_good_document(spark):
    # Words are made up for the test.
    rng = np.random.default_rng(8)
    lexicon = np.array(["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(800)])
    texts = [" ".join(lexicon[rng.integers(0, 800, 700)])[:4096] for _ in range(300)]
    texts += [" ".join(lexicon[rng.integers(0, 800, 60)]) for _ in range(40_000)]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}))
    limits = compression_rules.fit_limits(docs, docs.select("doc_id", F.lit(1).alias("quality")))

    compressor = zstandard.ZstdCompressor(level=3)
    judged = [t for t in texts if not compression_rules.judge(t, compressor)[5]]
    ratios = np.array([len(t) / len(compressor.compress(t.encode())) for t in judged])
    octaves = np.log2([len(t) for t in judged])
    whole = ratios[[len(t) == 4096 for t in judged]]
    assert np.allclose((limits.chunk.lowest, limits.chunk.highest), np.quantile(whole, (0.002, 0.998)), atol=2e-4)
    known = [c for c in np.unique(np.floor(octaves)) if (np.floor(octaves) == c).sum() >= 20]
    at, middle = ([np.median(x[np.floor(octaves) == c]) for c in known] for x in (octaves, ratios))
    off = ratios - np.interp(octaves, at, middle)
    low, high = np.transpose([np.quantile(off[np.floor(octaves) == c], (0.002, 0.99)) for c in known])
    first = next(b for b in limits.documents if b.min_bytes == 2 ** known[0])
    # The first learnt band is that of the sixteenth of a doubling in its middle.
    place = known[0] + 1 / 16
    expected = [np.interp(place, at, middle) + np.interp(place, at, x) for x in (low, high)]
    assert np.allclose((first.lowest, first.highest), expected, atol=4e-4)


def test_the_chunk_band_comes_from_every_chunk(spark):
    # Words are made up for the test. Later chunks use fewer of them, so they compress better.
    rng = np.random.default_rng(9)
    lexicon = np.array(["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(800)])
    texts = [" ".join(lexicon[rng.integers(0, 800, 900)])[:4096] + " ".join(lexicon[rng.integers(0, 200, 1500)])
             for _ in range(60)]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}))
    limits = compression_rules.fit_limits(docs, docs.select("doc_id", F.lit(1).alias("quality")))

    compressor = zstandard.ZstdCompressor(level=3)
    chunks = [t[i : i + 4096] for t in texts for i in (*range(0, len(t) - 4095, 4096), len(t) - 4096)]
    ratios = [4096 / len(compressor.compress(c.encode())) for c in chunks]
    assert np.allclose((limits.chunk.lowest, limits.chunk.highest), np.quantile(ratios, (0.002, 0.998)), atol=2e-4)


def test_languages_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    got = {r["doc_id"]: r for r in jobs.predict_languages(spark, sf001).collect()}
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(sf001 + "/documents.parquet").collect()}
    held = [i for i in got if zlib.crc32(str(i).encode()) % 4 == 2]
    assert held == [i for i in got if got[i]["held_out"]] and got.keys() == lang.keys()
    assert sum(got[i]["lang_pred"] == lang[i] for i in held) > 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    prototypes = language_id.fit_prototypes(spark.read.parquet(sf001 + "/documents.parquet"))
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs, prototypes).collect()}
    assert [i for i, p in odd.items() if p == "und"] == [0, 1, 2, 8]
    assert language_id.fit_prototypes(no_docs) == {} and language_id.identify(no_docs, prototypes).count() == 0
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, {}).collect()} == {"und"}


def test_profile_is_the_sum_of_its_bound_ngrams():
    text, total = " ab c ", 0
    for i in range(len(text) - 2):
        gram = [np.roll(language_id._letter_vector(ord(c)), 2 - k) for k, c in enumerate(text[i : i + 3])]
        total = total + gram[0] * gram[1] * gram[2]
    assert np.allclose(language_id.profiles(["zz", "Ab, (c)", ""])[1], total)


def test_toxic_documents_are_found_by_category(spark, odd_docs, no_docs):
    # Insults and threats are made up for the test.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        text = list(rng.choice(words, 40))
        insult, threat = int(i % 3 == 0), int(i % 6 == 0)
        text += ["grumblehead"] * insult + ["smashings" if i % 4 else "smashed"] * threat
        rows.append((i, " ".join(text)))
        labels.append((i, insult, threat if i != 5 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chain = toxicity.fit_chain(docs.where("doc_id < 400"), spark.createDataFrame(labels, "doc_id long, insult int, threat int"),
                               ("insult", "threat"))
    for r in toxicity.score(docs.where("doc_id >= 400"), chain).collect():
        assert (r["insult"] > 0.5, r["threat"] > 0.5) == (r["doc_id"] % 3 == 0, r["doc_id"] % 6 == 0)
    assert toxicity.score(odd_docs, chain).count() == odd_docs.count()
    assert toxicity.score(no_docs, chain).count() == 0
    empty = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, insult int"), ("insult",))
    assert max(r["insult"] for r in toxicity.score(docs, empty).collect()) < 0.01


def test_profiles_of_large_alphabets_are_made_in_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up texts of some thousand different characters.
    texts = ["".join(map(chr, 0x4E00 + rng.integers(0, 3000, 2000))) for _ in range(8)]
    monkeypatch.setattr(language_id, "_BLOCK_GRAMS", 1 << 20)
    whole = language_id.unit_profiles(texts)
    monkeypatch.setattr(language_id, "_BLOCK_GRAMS", 500)
    assert np.array_equal(language_id.unit_profiles(texts), whole)
    monkeypatch.setattr(language_id, "_SLICE_CHARS", 700)
    assert (np.sum(language_id.unit_profiles(texts) * whole, axis=1) > 0.99).all()


def test_quality_rules_and_packing_take_odd_and_no_rows(spark, odd_docs, no_docs):
    kept = compression_rules.keep_good(odd_docs)
    judged = {r["doc_id"] for r in compression_rules.measure(odd_docs).where("kept").collect()}
    assert kept.columns == odd_docs.columns and {r["doc_id"] for r in kept.collect()} == judged
    assert compression_rules.keep_good(no_docs).count() == 0 and compression_rules.measure(no_docs).count() == 0
    assert packing.pack_documents(no_docs, jobs.tokenizer_dir()).count() == 0
    assert packing.packed_sequences(no_docs, jobs.tokenizer_dir()).count() == 0
    packed = packing.packed_sequences(odd_docs, jobs.tokenizer_dir()).collect()
    assert {i for r in packed for i in r["doc_ids"]} == {r["doc_id"] for r in odd_docs.collect()}

"""Whole-table corpus jobs: each applies one operator with production settings.

Every job takes the session and the folder that holds the tables as Parquet
and returns a DataFrame. Nothing is sampled or cut: each reads all rows and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import (
    compression_rules,
    credentials,
    decontamination,
    language_id,
    line_dedup,
    packing,
    personal_data,
    repeated_passages,
    simhash,
    word_runs,
)
from hitparade.sources.tables import read_table

#: Secret kinds in the order in which spans that start together are listed.
SECRET_KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
PERSONAL_KINDS = ("email", "ip", "card", "phone", "number")


def tokenizer_dir() -> str:
    """The folder with tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens.

    One row per piece of a document: where it starts and ends in the document,
    a checksum of its ids, and its sequence and offset there.
    """
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir())


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by how well it compresses, with the counts behind the verdict.

    The limits are learnt from the documents labelled as good.
    """
    docs = read_table(spark, data_dir, "documents")
    limits = compression_rules.fit_limits(docs, read_table(spark, data_dir, "labels"))
    return compression_rules.measure(docs, limits)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learnt from three quarters of them.

    ``held_out`` marks the quarter whose labels the prototypes have not seen,
    so accuracy can be measured there.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language_id.fit_prototypes(docs.where(~held_out))
    return language_id.identify(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _listed(spans: Column, kinds: tuple[str, ...], kind_first: bool = False) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then kind or the other way round."""

    def place(s: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
        order = (rank, s["start"]) if kind_first else (s["start"], rank)
        return F.struct(*[c.cast("long").alias(n) for c, n in zip(order, ("first", "second"))], s["end"], s["kind"])

    start = "second" if kind_first else "first"
    return F.array_join(
        F.transform(
            F.sort_array(F.transform(spans, place)),
            lambda s: F.concat_ws(":", s["kind"], s[start].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets and linked credential parts in every document.

    Counts of the plain kinds, a checksum of their places, and all places.
    """
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    plain, every = F.col("plain"), F.concat("plain", "linked")
    return found.select(
        "doc_id", *[_count_kind(plain, k) for k in SECRET_KINDS[:3]],
        F.sha2(_listed(plain, SECRET_KINDS), 256).alias("base_sha256"),
        _listed(every, SECRET_KINDS).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the class of near copies it belongs to."""
    classes = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document that contains a benchmark passage, with the items found."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document.

    Counts of the plain kinds, a checksum of their places, and all places.
    """
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    plain, every = F.col("plain"), F.concat("plain", "voted")
    return found.select(
        "doc_id", *[_count_kind(plain, k) for k in PERSONAL_KINDS[:4]],
        F.sha2(_listed(plain, PERSONAL_KINDS, kind_first=True), 256).alias("base_sha256"),
        _listed(every, PERSONAL_KINDS, kind_first=True).alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has: word counts and a checksum of the rest."""
    found = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """The repetitive stretches of every document.

    Their number, the one that holds most periods (null without any), and
    checksums of all of them and of the text that stays when each is cut down
    to one period.
    """
    found = word_runs.collapse_runs(docs)
    # Products compare the shares exactly; of equal ones the first run stays.
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "text", strongest.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )

"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the documents table in order. Every stage is
written as Parquet to the session's shared folder before the next one reads
it, so a lost executor repeats one stage's tasks at most, and each result can be
looked at afterwards.

Documents with a null or empty text go in the first stage. Repeated rows stay or go
together until the last stage, which packs each of them. An empty table passes all
stages and gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitparade.llm import compression_rules, decontamination, jobs, line_dedup, packing, simhash
from hitparade.plans.workspace import new_run_dir, write_table
from hitparade.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word counts and compression bands learnt from good documents."""
    return compression_rules.keep_good(docs, compression_rules.fit_limits(docs, read_table(spark, sf_dir, "labels")))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_dir())


STAGES = [
    ("quality rules", quality),
    ("line dedup", unique_lines),
    ("simhash near-dedup", unique_documents),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}-{name.replace(' ', '_')}")
    return docs

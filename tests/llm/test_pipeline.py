"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture()
def tables(spark, scratch_dir):
    """Writes a data folder from another one, with changed documents."""

    def write(source: str, change) -> str:
        for name in TABLES:
            table = spark.read.parquet(f"{source}/{name}.parquet")
            (change(table) if name == "documents" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write


def packed_ids(packed) -> set:
    return {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}


def test_copies_and_leaks_do_not_get_through(spark, sf0001, tables):
    kept = packed_ids(corpus_pipeline.run(spark, sf0001))
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert kept and len(kept) < documents.count()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first()["text"]
    longest = sorted(kept, key=lambda i: -len(texts[i]))[:3]
    # Copies come after their originals; the passage stands among words of the test's own.
    filler = " ".join(f"quiet{i} river stone{i % 7} under the wide bridge" for i in range(40))
    added = [(10**9 + n, texts[i]) for n, i in enumerate(longest)] + [(2 * 10**9, f"{filler}\n{item}\n{filler[::2]}")]
    more = spark.createDataFrame(added, "doc_id long, text string")
    folder = tables(sf0001, lambda docs: docs.unionByName(more, allowMissingColumns=True))
    assert packed_ids(corpus_pipeline.run(spark, folder)) == kept


def test_every_stage_keeps_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
        assert after.count() <= docs.count()
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_no_documents_give_no_sequences(spark, sf0001, tables):
    assert corpus_pipeline.run(spark, tables(sf0001, lambda docs: docs.limit(0))).count() == 0

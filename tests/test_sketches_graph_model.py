"""Approximate counts, artist families and the hit classifier.

These have no exact SQL statement; they are checked against exact counts, a
brute-force union-find and held-out accuracy.
"""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hitparade.operators import components as G
from hitparade.operators import counts as C
from hitparade.operators import sketches as K
from hitparade.operators.classifier import hit_probabilities
from hitparade.sources.tables import read_entries

from helpers import entries_df


@pytest.fixture(scope="module")
def entries(spark, sf001):
    return read_entries(spark, sf001)


def test_approx_distinct_titles_within_two_percent(entries):
    est = K.approx_distinct_titles(entries).collect()[0].n_titles
    exact = C.distinct_titles(entries).collect()[0].n
    assert abs(est - exact) <= 0.02 * exact
    assert K.approx_distinct_titles(entries).collect()[0].n_titles == est


def test_approx_vocabulary_within_two_percent(entries):
    est = K.approx_vocabulary_size(entries).collect()[0].n_tokens
    exact = C.vocabulary_size(entries).collect()[0].n
    assert abs(est - exact) <= 0.02 * exact


def test_approx_titles_per_artist_within_five_percent(entries):
    est = {r.artist: r.n_titles for r in K.approx_distinct_titles_per_artist(entries).collect()}
    exact = {
        r.artist: r.n
        for r in entries.where(F.col("artist").isNotNull()).groupBy("artist")
        .agg(F.count_distinct("title").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for artist, n in exact.items():
        assert abs(est[artist] - n) <= 0.05 * n, artist


def test_empty_title_and_null_titles(spark):
    # Made-up entries with an empty and a null title.
    df = entries_df(spark, [("A", "", 1), ("A", "X", 0), ("B", None, 0)])
    est = {r.artist: r.n_titles for r in K.approx_distinct_titles_per_artist(df).collect()}
    assert est == {"A": 2.0, "B": 0.0}


def test_approx_top_words_bounds(entries):
    exact = {r.word: r.n for r in C.word_counts(entries).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c15 = ranked[14] if len(ranked) >= 15 else 0
    got = {r.word: r.n for r in K.approx_top_words(entries).collect()}
    assert len(got) <= 15
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.001 * total
        assert exact[word] >= c15 - 0.002 * total
    for word, n in exact.items():
        if n >= c15 + 0.002 * total:
            assert word in got


def _union_find(pairs, artists):
    parent = {a: a for a in artists}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_title = {}
    for artist, title in pairs:
        by_title.setdefault(title, []).append(artist)
    for group in by_title.values():
        for other in group[1:]:
            ra, rb = find(group[0]), find(other)
            if ra != rb:
                parent[ra] = rb
    families = {}
    for a in artists:
        families.setdefault(find(a), []).append(a)
    out = {}
    for fam in families.values():
        smallest = min(fam, key=lambda s: s.encode("utf-8"))
        for a in fam:
            out[a] = (smallest, len(fam))
    return out


def test_components_on_a_chain_and_odd_rows(spark):
    # Made-up entries: a chain of shared titles, empty and null titles and artists.
    rows = [
        ("E", "t1", 1), ("D", "t1", 0), ("D", "t2", 0), ("C", "t2", 0), ("C", "t3", 0),
        ("B", "t3", 0), ("B", "t4", 1), ("A", "t4", 0), ("A", "t4", 0),
        ("Z", "", 0), ("Y", "", 1), ("X", None, 0), (None, "t1", 0), ("a", "solo", 0),
        ("É", "t9", 0), ("Ω", "t9", 0),
    ]
    df = entries_df(spark, rows)
    got = {r.artist: (r.component, r.size) for r in G.artist_components(df).collect()}
    artists = {r[0] for r in rows if r[0] is not None}
    pairs = {(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None}
    assert got == _union_find(pairs, artists)
    assert got["E"] == ("A", 5) and got["X"] == ("X", 1) and got["Y"] == ("Y", 2)


def test_components_match_union_find(entries):
    got = {r.artist: (r.component, r.size) for r in G.artist_components(entries).collect()}
    pairs = {(r.artist, r.title) for r in G.artist_title_edges(entries).collect()}
    artists = {r.artist for r in entries.where(F.col("artist").isNotNull()).select("artist").distinct().collect()}
    assert got == _union_find(pairs, artists)


def test_classifier_auc_and_repeatability(entries):
    scored = hit_probabilities(entries)
    labels = (
        entries.where((F.col("chart_week") >= F.lit("2021-01-01").cast("date"))
                      & F.col("flag").isin(0, 1) & F.col("title").isNotNull())
        .select("entry_id", F.col("flag").cast("double").alias("label"))
        .dropDuplicates(["entry_id"])
    )
    joined = scored.join(labels, "entry_id")
    assert scored.count() == labels.count() == joined.count()
    assert joined.where((F.col("p_hit") < 0) | (F.col("p_hit") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_hit", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    again = {r.entry_id: r.p_hit for r in hit_probabilities(entries).collect()}
    first = {r.entry_id: r.p_hit for r in scored.collect()}
    assert again.keys() == first.keys()
    assert all(abs(again[k] - first[k]) < 1e-9 for k in first)


def test_classifier_quality_row(entries):
    from hitparade.operators.classifier import quality

    row = quality(entries).first()
    assert row.auc >= 0.70 and row.n_train > 0 and row.n_test > 0

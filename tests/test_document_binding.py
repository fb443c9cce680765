"""Chart statistics over documents read as chart entries, against figures
measured independently (with another engine) for that binding: language and source as the artist, the first 40
characters of the text (ASCII upper-cased, quote as '*', line breaks as
spaces) as the title, and the quality label as the hit flag."""

from __future__ import annotations

import os

import pytest

from hitparade.operators import reports as R

BINDING = """
SELECT d.doc_id AS entry_id,
       d.lang || '-' || d.source AS artist,
       translate(substr(d.text, 1, 40),
                 'abcdefghijklmnopqrstuvwxyz' || chr(39) || chr(10) || chr(13),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ*  ') AS title,
       coalesce(l.quality, 0) AS flag
FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""

# entries, hits, distinct titles, distinct hit titles, tokens, distinct tokens,
# and the first three top words with their counts.
MEASURED = {
    "sf0.001": ((200, 76, 159, 64, 1370, 758), [("LA", 23), ("E", 19), ("ANEA.", 16)]),
    "sf0.01": ((1000, 341, 747, 279, 7003, 2834), [("DE", 93), ("E", 79), ("|", 72)]),
}


def test_binding_artist_tie_at_the_cut(spark, data_root):
    from hitparade.operators import counts as C

    folder = os.path.join(data_root, "sf0.01")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").createOrReplaceTempView(table)
    entries = spark.sql(BINDING)
    counts = sorted((r.n for r in C.artist_counts(entries).collect()), reverse=True)
    assert counts[14] == counts[15] == 29
    top = sorted(R.top_artists(entries).collect())
    assert len(top) == 15 and top[-1].n == 29
    # The tie is cut by artist name in code-point order.
    tied = sorted(r.artist for r in C.artist_counts(entries).collect() if r.n == 29)
    assert top[-1].artist == tied[sum(1 for r in top if r.n == 29) - 1]

"""Jobs on seven entries worked out by hand: nulls, an exact copy, ties and odd spacing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from hitparade.plans import batch

from helpers import rows, same_rows

LOADED = dt.datetime(2021, 2, 1)
FIRST, SECOND = dt.date(2020, 1, 4), dt.date(2020, 1, 11)
THIRD, FOURTH = dt.date(2021, 1, 2), dt.date(2021, 1, 9)

# All entries and terms are made up for these tests.
ENTRIES = [
    (1, "K", FIRST, 1, "ANN", "LOVE, LOVE ME", 1, LOADED),
    (1, "K", FIRST, 1, "ANN", "LOVE, LOVE ME", 1, LOADED),
    (2, "K", FIRST, 2, "BOB", "LOVELY Love", 0, LOADED),
    (3, "K", SECOND, 1, "ANN", None, 1, LOADED),
    (4, "K", THIRD, 1, None, "ROCK & ROLL", 1, LOADED),
    (5, "K", THIRD, 2, "BOB", "LOVE, LOVE ME", None, LOADED),
    (6, "K", FOURTH, 1, "CY", " THE LOVE! ", 2, LOADED),
]
WATCHED = [(1, "LOVE"), (2, "LOVE"), (3, "love"), (4, None), (5, ""), (6, "ROCK"), (7, "LOVE!")]
STOPPED = [("LOVE",), ("LOVE",), ("me",), ("",), (None,)]

LOVE_TOKENS = [(1, "LOVE"), (2, "LOVE"), (3, "ME")]
TOKENS = {
    1: LOVE_TOKENS * 2, 2: [(1, "LOVELY"), (2, "Love")], 4: [(1, "ROCK"), (2, ""), (3, "ROLL")],
    5: LOVE_TOKENS, 6: [(1, ""), (2, "THE"), (3, "LOVE")],
}

EXPECTED = {
    batch.filter_hits: [e for e in ENTRIES if e[0] in (1, 3, 4)],
    batch.tokenize_titles: [(i, *t) for i, tokens in TOKENS.items() for t in tokens],
    batch.remove_stop_words: [
        (1, 1, "LOVE"), (1, 2, "LOVE"), (1, 1, "LOVE"), (1, 2, "LOVE"), (2, 1, "LOVELY"), (2, 2, "Love"),
        (4, 1, "ROCK"), (4, 3, "ROLL"), (5, 1, "LOVE"), (5, 2, "LOVE"), (6, 3, "LOVE"),
    ],
    batch.entries_with_word: [e for e in ENTRIES if e[0] in (1, 5, 6)],
    batch.custom_stop_word_counts: [("ME", 3), ("LOVELY", 1), ("Love", 1), ("ROCK", 1), ("ROLL", 1), ("THE", 1)],
    batch.artist_hit_rate: [("ANN", 3, 3, 100.0), ("BOB", 2, 0, 0.0), ("CY", 1, 0, 0.0)],
    batch.shared_titles: [("LOVE, LOVE ME", 2, 3, 2)],
    batch.word_entry_counts: [("LOVE", 4), ("love", 0), ("", 1), ("ROCK", 1), ("LOVE!", 0)],
    batch.word_hit_counts: [("LOVE", 2), ("love", 0), ("", 1), ("ROCK", 1), ("LOVE!", 0)],
    batch.watch_term_hit_rates: [
        ("LOVE", 4, 2, 50.0, 100.0), ("love", 0, 0, None, 0.0), ("", 1, 1, 100.0, 50.0),
        ("ROCK", 1, 1, 100.0, 50.0), ("LOVE!", 0, 0, None, 0.0),
    ],
    batch.word_hit_rate_all: [
        ("LOVE", 7, 4, 2, 50.0, 100.0), ("LOVELY", 1, 1, 0, 0.0, 0.0), ("Love", 1, 1, 0, 0.0, 0.0),
        ("ROCK", 1, 1, 1, 100.0, 50.0), ("ROLL", 1, 1, 1, 100.0, 50.0),
    ],
    batch.yearly_top_words: [
        (2020, 1, "LOVE", 4), (2020, 2, "LOVELY", 1), (2020, 3, "Love", 1),
        (2021, 1, "LOVE", 3), (2021, 2, "ROCK", 1), (2021, 3, "ROLL", 1),
    ],
    batch.yearly_top_artists: [(2020, 1, "ANN", 3), (2020, 2, "BOB", 1), (2021, 1, "BOB", 1), (2021, 2, "CY", 1)],
}


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entries = ("entry_id long, chart_code string, chart_week date, position int, artist string, title string, "
               "flag int, loaded_at timestamp_ntz")
    for name, data, schema in (("chart_entries", ENTRIES, entries), ("watch_terms", WATCHED, "term_id long, word string"),
                               ("stop_terms", STOPPED, "word string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_worked_example(spark, tables, job):
    assert same_rows(rows(job(spark, tables)), EXPECTED[job])

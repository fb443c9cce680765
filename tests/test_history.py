"""Chart history, slot versions, weekly movement and songs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
import string
from collections import Counter, defaultdict

import pytest

from hitparade.operators import history as H
from hitparade.operators import slots, songs
from hitparade.plans import history as jobs
from hitparade.sources.tables import read_entries, read_lines

from helpers import rows, same_rows

PLACE = re.compile(r"\uFEFF?[ \t\n\x0b\f\r]*([^,]+),([0-9]{4}),([0-9]{2}),([0-9]{1,2})[A-Z]*,[ \t\n\x0b\f\r]*")
PUNCTUATION = str.maketrans("", "", string.punctuation)


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def form(text: str) -> str:
    return re.sub("[\x00-\x20]+", " ", text.translate(PUNCTUATION).upper()).strip(" ")


def slow_history(spark, folder) -> tuple[dict, set]:
    from hitparade.operators.lines import tag_lines

    best, rejected = {}, set()

    def deliver(slot, order, row):
        if slot not in best or order > best[slot][0]:
            best[slot] = (order, row)

    for r in tag_lines(read_lines(spark, folder)).collect():
        place = PLACE.fullmatch(r.raw.split("'")[0]) if r.status == "ok" else None
        try:
            week = dt.date.fromisocalendar(int(place[2]), int(place[3]), 6)
        except (TypeError, ValueError):
            rejected.add(r.line_id)
            continue
        deliver((place[1], week, int(place[4])), (r.arrived_at, 0, r.line_id), (r.artist, r.title, r.flag, r.arrived_at, "lines"))
    for r in read_entries(spark, folder).collect():
        deliver((r.chart_code, r.chart_week, r.position), (r.loaded_at, 1, r.entry_id),
                (r.artist, r.title, r.flag, r.loaded_at, "entries"))
    return {slot: row for slot, (_, row) in best.items()}, rejected


def test_history_and_catalogue(spark, folder, scratch_dir):
    expected, rejected = slow_history(spark, folder)
    got = jobs.merged_chart_history(spark, folder, f"{scratch_dir}/out")
    assert same_rows([tuple(r) for r in got.collect()], [(*slot, *row) for slot, row in expected.items()])
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert {r.line_id for r in quarantine.collect()} == rejected and quarantine.columns == ["line_id", "value"]

    found = defaultdict(list)
    for (_, week, position), (artist, title, flag, _, _) in expected.items():
        if artist is not None and title is not None:
            found[form(artist), form(title)].append((artist, title, flag, week, position))
    catalogue = []
    for entries in found.values():
        names = Counter((e[0], e[1]) for e in entries)
        name = min(names, key=lambda n: (-names[n], n))
        weeks = [e[3] for e in entries]
        catalogue.append((*name, len(names), len(entries), sum(e[2] == 1 for e in entries), min(weeks), max(weeks),
                          min(e[4] for e in entries)))
    assert same_rows(rows(songs.song_catalogue(got)), catalogue)


def test_slot_versions(spark, folder):
    entries = read_entries(spark, folder)
    seen = defaultdict(set)
    for r in entries.collect():
        seen[r.chart_code, r.chart_week, r.position].add((r.loaded_at, r.entry_id, r.artist, r.title, r.flag))
    expected = []
    for slot, versions in seen.items():
        ordered = sorted(versions, key=lambda v: v[:2])
        for i, (start, *row) in enumerate(ordered):
            end = ordered[i + 1][0] if i + 1 < len(ordered) else None
            expected.append((*slot, i + 1, *row, start, end))
    assert same_rows(rows(jobs.chart_slot_versions(spark, folder)), expected)
    late_first = H.merge_versions(H.slot_versions(entries.where("entry_id % 3 = 0")), entries.where("entry_id % 3 != 0"))
    assert same_rows(rows(late_first), expected)


def test_weekly_movement(spark, folder):
    chart = slots.latest_per_slot(read_entries(spark, folder)).collect()
    charted = defaultdict(lambda: defaultdict(list))
    for r in chart:
        charted[r.chart_code, r.artist, r.title][r.chart_week].append(r.position)
    expected = []
    for r in chart:
        values = (None,) * 4
        if r.artist is not None and r.title is not None:
            weeks = charted[r.chart_code, r.artist, r.title]
            known = [w for w in weeks if w <= r.chart_week]
            last = min(weeks.get(r.chart_week - dt.timedelta(7), [None]))
            move = ("new" if len(known) == 1 else "re-entry" if last is None else
                    "up" if r.position < last else "down" if r.position > last else "same")
            values = (last, min(min(weeks[w]) for w in known), len(known), move)
        expected.append((r.chart_code, r.chart_week, r.position, r.artist, r.title, *values))
    assert same_rows(rows(jobs.weekly_chart_movement(spark, folder)), expected)


def test_word_hit_odds(spark):
    # Made-up songs. For LOVE, artist A gives a=1 b=1 c=1 d=1 of 4 songs and artist B a=1 b=0 c=0 d=1 of 2.
    data = [("A", "LOVE ME", 1), ("A", "LOVE ME", 0), ("A", "NIGHT", 1), ("A", "LOVE, LOVE", 0), ("A", "DAY", None),
            ("B", "LOVE", 1), ("B", "RAIN", 0), ("C", None, 1), (None, "LOVE", 1)]
    got = {r.word: tuple(r)[1:] for r in songs.word_hit_odds(spark.createDataFrame(data, "artist string, title string, flag int")).collect()}
    assert got["LOVE"] == (3, 2, (1 / 4 + 1 / 2) / (1 / 4))
    assert got["NIGHT"] == (1, 1, None) and got["RAIN"] == (1, 0, 0.0) and "ME" not in got
    assert set(got) == {"LOVE", "NIGHT", "DAY", "RAIN"}

"""Year-end charts, text export, exits, quantiles, bursts, phrases, likenesses, strengths and forecasts.

Each is compared with a plain Python version of its definition over the same rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from hitparade.functions.text import STOP_WORDS
from hitparade.operators import bursts, forecast, longevity, phrases, similar_names, songs, strength
from hitparade.operators.history import with_slots
from hitparade.operators.slots import latest_per_slot
from hitparade.plans import batch, history
from hitparade.plans.workspace import shared_dir
from hitparade.sources.tables import read_entries

from helpers import rows, same_rows
from test_history import form


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def chart(spark, folder):
    return latest_per_slot(read_entries(spark, folder)).persist()


def held_words(spark, titles) -> dict[str, set]:
    from hitparade.functions.text import member_words

    found = spark.createDataFrame([(t,) for t in titles], "title string").select("title", member_words("title").alias("w"))
    return {r.title: set(r.w) - set(STOP_WORDS) for r in found.collect()}


def song_weeks(chart) -> dict:
    found = defaultdict(set)
    for r in chart.where("artist is not null and title is not null").collect():
        found[r.chart_code, r.artist, r.title].add(r.chart_week)
    return found


def test_year_end_charts(spark, folder, scratch_dir):
    merged = history.merged_chart_history(spark, folder, f"{scratch_dir}/h").where(
        "artist is not null and title is not null").collect()
    names, points, weeks = defaultdict(Counter), Counter(), defaultdict(set)
    for r in merged:
        song = form(r.artist), form(r.title)
        names[song][r.artist, r.title] += 1
        key = (r.chart_code, r.chart_week.year, song)
        points[key] += 41 - r.position if 1 <= r.position <= 40 else 0
        weeks[key].add(r.chart_week)
    by_year = defaultdict(list)
    for key in weeks:
        by_year[key[:2]].append(points[key])
    expected = [
        (*key[:2], 1 + sum(p > points[key] for p in by_year[key[:2]]),
         *min(names[key[2]], key=lambda n: (-names[key[2]][n], n)), points[key], len(weeks[key])) for key in weeks]
    assert same_rows(rows(history.year_end_charts(spark, folder, f"{scratch_dir}/y")), expected)


def test_exported_files_read_back(spark, folder, scratch_dir):
    lines = history.export_chart_text_files(spark, folder, f"{scratch_dir}/out")
    kept = latest_per_slot(read_entries(spark, folder)).collect()
    left_out = {r.entry_id for r in spark.read.parquet(f"{scratch_dir}/out/left_out").collect()}
    assert lines.count() + len(left_out) == len(kept)
    read = {(r.chart_code, r.chart_week, r.position): (r.artist, r.title, r.flag) for r in with_slots(lines).collect()}
    for r in kept:
        if r.entry_id not in left_out:
            assert read[r.chart_code, r.chart_week, r.position] == (r.artist.replace("'", "*"), r.title.replace("'", "*"), r.flag)
        else:
            texts = (r.chart_code, r.artist, r.title)
            assert None in (*texts, r.flag) or r.flag not in range(10) or any(set(t) & set("\n\r,") for t in texts)
    by_file = defaultdict(list)
    for r in sorted(lines.collect()):
        by_file[r.source_file].append(r.value)
    assert all(name.startswith("feeds/") and name.endswith(".txt") for name in by_file)
    written = [open(name, encoding="utf-8", newline="").read() for name in glob.glob(f"{scratch_dir}/out/files/*/*.txt")]
    assert sorted(written) == sorted("".join(f"{v}\n" for v in values) for values in by_file.values())
    report = batch.chart_report_from_text_files(spark, f"{scratch_dir}/out/files/*", out_dir=f"{scratch_dir}/report")
    assert report.where("section = 'R2'").count() > 0


def test_exit_estimate(chart):
    latest = defaultdict(lambda: dt.date.min)
    for r in chart.collect():
        latest[r.chart_code] = max(latest[r.chart_code], r.chart_week)
    by_chart = defaultdict(list)
    for (code, *_), weeks in song_weeks(chart).items():
        by_chart[code].append((len(weeks), max(weeks) < latest[code]))
    expected = []
    for code, durations in by_chart.items():
        stayed = Fraction(1)
        for weeks in sorted({n for n, left in durations if left}):
            at_risk, exits = sum(n >= weeks for n, _ in durations), durations.count((weeks, True))
            stayed *= 1 - Fraction(exits, at_risk)
            expected.append((code, weeks, at_risk, exits, round(float(stayed), 9)))
    assert same_rows(rows(longevity.exit_estimate(chart)), expected)


def test_quantiles_from_summaries(spark, chart):
    summaries = longevity.weeks_summaries(chart)
    by_chart = defaultdict(list)
    for (code, *_), weeks in song_weeks(chart).items():
        by_chart[code].append(len(weeks))
        by_chart[None].append(len(weeks))
    found = longevity.weeks_quantiles(summaries).collect()
    assert len(found) == 4 * len(by_chart)
    for code, p, weeks in found:
        values = by_chart[code]
        assert weeks in values
        assert sum(v < weeks for v in values) / len(values) <= p + 0.01
        assert sum(v <= weeks for v in values) / len(values) >= p - 0.01
    assert longevity.weeks_quantiles(summaries.limit(0)).count() == 0


def cheapest_labels(held: list[int], every: list[int], share: float) -> tuple:
    """The least cost of all labellings, then the fewest burst weeks, and the labels."""
    def cost(r: int, d: int, q: float) -> float:
        return -r * math.log(q) - (d - r) * math.log(1 - q)

    best = None
    for labels in itertools.product((0, 1), repeat=len(held)):
        runs = sum(b and not a for a, b in zip((0, *labels), labels))
        total = sum(cost(r, d, share * (1 + b)) for r, d, b in zip(held, every, labels)) + runs * math.log(len(held))
        key = (round(total, 9), sum(labels))
        best = min(best or (key, labels), (key, labels), key=lambda x: x[0])
    return best


def test_bursts_cost_least(spark):
    rng = random.Random(2)
    # Made-up charts of ten weeks, in which some words come in waves.
    data, waves = [], {w: rng.randrange(10) for w in ("SUN", "RAIN", "SNOW", "WIND")}
    for week in range(10):
        day = dt.date(2020, 1, 4) + dt.timedelta(7 * week)
        for _ in range(rng.randrange(15, 40)):
            held = [w for w, start in waves.items() if rng.random() < (0.5 if start <= week < start + 3 else 0.08)]
            data.append((day, " ".join(["COMMON", *held, *held[:1]])))
        data.append((day, None))
    found = defaultdict(list)
    for r in bursts.word_bursts(spark.createDataFrame(data, "chart_week date, title string")).collect():
        found[r.word].append(r)
    titled = [d for d in data if d[1] is not None]
    days = sorted({d for d, _ in titled})
    every = [sum(d == day for d, _ in titled) for day in days]
    assert "COMMON" not in found and found
    for word in waves:
        held = [sum(d == day and word in t.split() for d, t in titled) for day in days]
        share = sum(held) / len(titled)
        _, labels = cheapest_labels(held, every, share)
        expected = []
        for in_burst, group in itertools.groupby(range(len(days)), key=lambda i: labels[i]):
            if in_burst:
                g = list(group)
                weight = sum(held[i] * math.log(2) + (every[i] - held[i]) * math.log((1 - 2 * share) / (1 - share)) for i in g)
                expected.append((days[g[0]], days[g[-1]], sum(held[i] for i in g), round(weight, 6)))
        got = sorted((r.first_week, r.last_week, r.n_rows, round(r.weight, 6)) for r in found[word])
        assert got == expected


def test_phrases_are_closed_word_sets(spark):
    rng = random.Random(5)
    medley = [f"M{i}" for i in range(70)]  # a made-up medley that charted several times
    data = [(f"artist {i}", " ".join(rng.sample(["LOVE", "NIGHT", "DAY", "RAIN", "SUN", "BLUE"], rng.randint(0, 5)) + ["THE"]))
            for i in range(120)]
    data += [(f"band {i}", " ".join([*medley, *rng.sample(["LOVE", "NIGHT"], i % 2)])) for i in range(9)]
    data += [data[0], (None, "LOVE NIGHT"), ("x", None), ("y", "")]
    sets = [frozenset(w) for w in (held_words(spark, [t])[t] for _, t in {d for d in data if None not in d})]
    least = 0.05 * len(sets)
    # Every closed set is an intersection of some songs' words.
    closed, new = set(), set(sets)
    while new:
        closed |= new
        new = {a & b for a in new for b in set(sets)} - closed
    expected = {}
    for words in closed:
        n = sum(words <= s for s in sets)
        if len(words) > 1 and n >= least:
            expected[" ".join(sorted(words))] = n
    found = phrases.title_phrases(spark.createDataFrame(data, "artist string, title string"), min_share=0.05)
    assert dict(map(tuple, found.collect())) == expected and len(expected) > 10
    assert phrases.title_phrases(spark.createDataFrame([], "artist string, title string")).count() == 0


@pytest.mark.parametrize("likeness", [0.5, 0.7])
def test_alike_names_match_a_full_comparison(spark, likeness):
    rng = random.Random(7)
    base = ["".join(rng.choice("ABC ") for _ in range(rng.randint(1, 12))).strip() or "A" for _ in range(60)]
    names = {n: rng.randint(1, 9) for b in base for n in (b, b + "A", b[:-1] or "B", "X" + b)}

    def pieces(name: str) -> set:
        return {f" {name} "[i : i + 3] for i in range(len(name))}

    def alike(a: str, b: str) -> float:
        return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))

    expected = {(a, b): alike(a, b) for a, b in itertools.combinations(sorted(names), 2) if alike(a, b) >= likeness}
    found = similar_names.alike_names(spark.createDataFrame(list(names.items()), "name string, n long"), likeness).collect()
    assert {(r.a, r.b): r.likeness for r in found} == expected
    assert all((r.n_a, r.n_b) == (names[r.a], names[r.b]) for r in found)


def test_the_more_frequent_name_is_likely(spark):
    artists = ["The Midnight Owls"] * 3 + ["the midnight  owls!", "The Midnigt Owls", "Other", None, "!!"]
    found = similar_names.misspelled_artists(spark.createDataFrame([(a,) for a in artists], "artist string")).collect()
    assert [(r.name, r.likely_name, r.n_rows, r.n_likely_rows) for r in found] == [("THE MIDNIGT OWLS", "THE MIDNIGHT OWLS", 1, 4)]


def test_strengths_are_the_most_likely_ones(spark):
    rng = random.Random(3)
    artists = {f"a{i}": rng.gauss(0, 1) for i in range(8)}
    data = []
    for chart, week in itertools.product("XY", range(12)):
        some = rng.sample(sorted(artists)[:5] if chart == "X" else sorted(artists)[4:], 4)
        order = sorted(some, key=lambda a: -artists[a] + rng.gauss(0, 1))
        data += [(chart, dt.date(2020, 1, 4) + dt.timedelta(7 * week), 3 * p + 1, a) for p, a in enumerate([*order, order[0], None])]
    data.append(("Z", dt.date(2020, 1, 4), 1, "alone"))
    names, wins = sorted(artists), np.zeros((8, 8))
    for a, b in itertools.permutations(data, 2):
        if a[:2] == b[:2] and a[2] < b[2] and a[3] and b[3] and a[3] != b[3]:
            wins[names.index(a[3]), names.index(b[3])] += 1
    logs = np.zeros(8)
    for _ in range(50):  # Newton's method
        chance = 1 / (1 + np.exp(logs[None, :] - logs[:, None]))
        both = wins + wins.T
        gradient = (wins - both * chance).sum(axis=1) - logs
        weight = both * chance * (1 - chance)
        logs += np.linalg.solve(np.diag(weight.sum(axis=1) + 1) - weight, gradient)
    found = dict(map(tuple, strength.artist_strengths(
        spark.createDataFrame(data, "chart_code string, chart_week date, position int, artist string")).collect()))
    assert found.pop("alone") == 1
    assert np.allclose([found[n] for n in names], np.exp(logs), rtol=1e-4)


def test_forecasts_beat_repeating_the_position(spark, sf001):
    chart = latest_per_slot(read_entries(spark, sf001))
    found = {tuple(r)[:4]: r.forecast for r in forecast.next_week_positions(chart).collect()}
    positions = {(r.chart_code, r.chart_week, r.artist, r.title): r.position for r in forecast.weekly_positions(chart).collect()}
    assert found.keys() == {k for k in positions if k[1] >= dt.date(2021, 1, 1)}
    past = defaultdict(list)
    for key in sorted(positions, key=lambda k: k[1]):
        past[key[0], key[2], key[3]].append((key[1], positions[key]))
    errors = []
    for (code, week, artist, title), guess in found.items():
        actual = positions.get((code, week + dt.timedelta(7), artist, title))
        if actual is not None:
            known = [p for w, p in past[code, artist, title] if w <= week]
            errors.append([(actual - x) ** 2 for x in (guess, known[-1], sum(known) / len(known))])
    model, repeated, mean = np.mean(errors, axis=0)
    assert len(errors) >= 100 and model <= repeated and model <= 1.1 * mean
    early = chart.where("chart_week < '2022-06-01'")
    assert all(found[tuple(r)[:4]] == r.forecast for r in forecast.next_week_positions(early).collect())


def test_a_sole_winner_and_each_pair_told_once(spark):
    week = dt.date(2020, 1, 4)
    data = [("X", week + dt.timedelta(7 * n), p, a) for n in range(3) for p, a in enumerate(["first", "second", "third"], 1)]
    before = set(glob.glob(f"{shared_dir(spark)}/hitparade/comparisons/*"))
    found = dict(map(tuple, strength.artist_strengths(spark.createDataFrame(
        data, "chart_code string, chart_week date, position int, artist string")).collect()))
    logs = np.zeros(3)
    for _ in range(5000):  # steps along the gradient
        chance = 1 / (1 + np.exp(logs[None, :] - logs[:, None]))
        wins = 3 * np.triu(np.ones((3, 3)), 1)
        logs += 0.05 * ((wins - (wins + wins.T) * chance).sum(axis=1) - logs)
    assert np.allclose([found[a] for a in ("first", "second", "third")], np.exp(logs), rtol=1e-3)
    written, = set(glob.glob(f"{shared_dir(spark)}/hitparade/comparisons/*")) - before
    assert spark.read.parquet(written).where("label = 1").count() == 3 and spark.read.parquet(written).count() == 4


def test_weeks_of_a_year_are_counted_without_another_exchange(spark, capsys):
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in (0, 1, 62, 63, 64, 127, 128, 300, 365, 366)]
    data = [("X", day, p, "an artist", "a title", 0) for day in days for p in (1, 50)]
    charts = songs.year_end_charts(spark.createDataFrame(
        data, "chart_code string, chart_week date, position int, artist string, title string, flag int"))
    assert sorted((r.year, r.weeks, r.points) for r in charts.collect()) == [(2020, 9, 360), (2021, 1, 40)]
    charts.explain()
    assert "distinct" not in capsys.readouterr().out

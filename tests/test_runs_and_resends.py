"""Chart runs and resent-file checks on hand-built rows, against brute force."""

from __future__ import annotations

import datetime as dt

from hitparade.operators.deliveries import resent_file_check
from hitparade.operators.runs import chart_runs

from helpers import rows

SCHEMA = ("entry_id long, chart_code string, chart_week date, position int, artist string, "
          "title string, flag int, loaded_at timestamp_ntz")
SAT = dt.date(2020, 1, 4)
T = dt.datetime(2020, 2, 1)


def _week(i: int) -> dt.date:
    return SAT + dt.timedelta(days=7 * i)


def brute_force_runs(data):
    weeks = {}
    for _, chart, week, _, artist, title, _, _ in data:
        if artist is None or title is None:
            continue
        weeks.setdefault((chart, artist, title), set()).add(week)
    out = []
    for song, ws in weeks.items():
        ordered = sorted(ws)
        start = prev = ordered[0]
        for w in ordered[1:]:
            if (w - prev).days != 7:
                out.append((*song, start, prev, (prev - start).days // 7 + 1))
                start = w
            prev = w
        out.append((*song, start, prev, (prev - start).days // 7 + 1))
    return sorted(out)


def test_runs_split_at_gaps(spark):
    # Made-up entries: copies, a second chart, a gap, case-different artists and nulls.
    data = [
        (1, "T", _week(0), 1, "A", "X", 0, T), (2, "T", _week(1), 3, "A", "X", 0, T),
        (3, "T", _week(1), 3, "A", "X", 0, T), (4, "T", _week(2), 9, "A", "X", 1, T),
        (5, "T", _week(5), 2, "A", "X", 0, T), (6, "T", _week(6), 2, "A", "X", 0, T),
        (7, "U", _week(1), 2, "A", "X", 0, T), (8, "T", _week(0), 4, "a", "X", 0, T),
        (9, "T", _week(3), 5, None, "X", 0, T), (10, "T", _week(4), 5, "A", None, 0, T),
        (11, "T", _week(9), 1, "B", "", 1, T),
    ]
    got = sorted(rows(chart_runs(spark.createDataFrame(data, SCHEMA))))
    assert got == brute_force_runs(data)
    assert ("T", "A", "X", _week(0), _week(2), 3) in got


LINES_SCHEMA = "line_id long, source_file string, line_no int, value string, arrived_at timestamp_ntz"


def test_resends(spark):
    a1, a2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    # Made-up deliveries: an identical resend, a changed one, one without an
    # original and one with a repeated line.
    data = [
        (1, "f/1.txt", 1, "x", a1), (2, "f/1.txt", 2, "y", a1),
        (3, "f/1.resend.txt", 1, "x", a2), (4, "f/1.resend.txt", 2, "y", a2),
        (5, "f/2.txt", 1, "x", a1), (6, "f/2.txt", 2, "y", a1),
        (7, "f/2.resend.txt", 1, "x", a2), (8, "f/2.resend.txt", 2, "z", a2),
        (9, "f/3.resend.txt", 1, "x", a2),
        (10, "f/4.txt", 1, "x", a1), (11, "f/4.resend.txt", 1, "x", a2), (12, "f/4.resend.txt", 1, "x", a2),
        (13, "f/5.txt", 1, "", a1),
    ]
    got = {r.source_file: r for r in resent_file_check(spark.createDataFrame(data, LINES_SCHEMA)).collect()}
    assert set(got) == {"f/1.resend.txt", "f/2.resend.txt", "f/3.resend.txt", "f/4.resend.txt"}
    assert got["f/1.resend.txt"].identical and got["f/1.resend.txt"].original_file == "f/1.txt"
    assert got["f/1.resend.txt"].original_arrived_at == a1
    assert not got["f/2.resend.txt"].identical
    assert not got["f/3.resend.txt"].identical and got["f/3.resend.txt"].original_file is None
    assert not got["f/4.resend.txt"].identical and got["f/4.resend.txt"].n_lines == 2


def test_artist_number_one_runs(spark):
    from hitparade.operators.runs import artist_number_one_runs

    # Made-up entries: hits in weeks 0, 1, 2, 5 and 6 for A on chart T, a non-hit
    # in week 3, a hit on another chart, a null artist and a flag of 2.
    data = [
        (1, "T", _week(0), 1, "A", "X", 1, T), (2, "T", _week(1), 1, "A", "Y", 1, T),
        (3, "T", _week(1), 2, "A", "Z", 1, T), (4, "T", _week(2), 1, "A", "X", 1, T),
        (5, "T", _week(3), 1, "A", "X", 0, T), (6, "T", _week(5), 1, "A", "X", 1, T),
        (7, "T", _week(6), 1, "A", "X", 1, T), (8, "U", _week(3), 1, "A", "X", 1, T),
        (9, "T", _week(3), 2, None, "X", 1, T), (10, "T", _week(4), 3, "B", "X", 2, T),
    ]
    got = sorted(rows(artist_number_one_runs(spark.createDataFrame(data, SCHEMA))))
    assert got == [("T", "A", 5, 3), ("U", "A", 1, 1)]

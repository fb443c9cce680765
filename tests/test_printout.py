"""The legacy rankings per file: parser messages, values and files that ended early."""

from __future__ import annotations

import math

from hitparade.operators.printout import legacy_entries, printed_rankings

# Made-up lines for this test: [line, status, artist, title, flag] for lines
# that parse, fail at each parser stage, or abort on a flag that is not a digit.
MESSAGE_CASES = [
    ("1,'A','S',1", "ok", "A", "S", 1),
    ("  ,'A','S',1", "malformed", "Failure: ",
     "string matching regex `([^']*)([^\\\\D])(,)' expected but `,' found", -1),
    ("1,',A','S',1", "malformed", "Failure: ",
     "string matching regex `(')([^']*)(')' expected but `A' found", -1),
    ("1,'A','DON'T',1", "malformed", "Failure: ", "`,' expected but `T' found", -1),
    ("1,'A','S', ", "malformed", "Failure: ",
     "string matching regex `[^\\\\D]' expected but end of source found", -1),
    ("id,artist,song,flag", "malformed", "Failure: ",
     "string matching regex `(')([^']*)(')' expected but `f' found", -1),
    ("", "malformed", "Failure: ",
     "string matching regex `([^']*)([^\\\\D])(,)' expected but end of source found", -1),
    ("1,'A','S',٣", "bad_flag", "Failure: ", None, -1),
    ("1,'A','S',x", "bad_flag", "Failure: ", None, -1),
    ("1, 'A' 'S',1", "malformed", "Failure: ", "`,' expected but `'' found", -1),
]

# A made-up chart of eight lines.
GOLDEN_LINES = [
    "1,'ALPHA','LOVE LOVE ME',1",
    "2,'ALPHA','BABY, I*M YOURS!',0",
    "3,'ALPHA','NIGHT TRAIN',1",
    "4,'BETA','NIGHT TRAIN',1",
    "5,'BETA','THE LOVE OF MY BABY',0",
    "6,'GAMMA, JR.','MR. NIGHT (PART 1)',0",
    "7,'DELTA','ROCK & ROLL LOVE',1",
    "8,'DELTA','LOVELY Love',0",
]


def _lines(spark, texts, file="a.txt"):
    return spark.createDataFrame([(i, file, t) for i, t in enumerate(texts)], "line_id long, source_file string, value string")


def test_parser_messages(spark):
    got = {r.line_id: r for r in legacy_entries(_lines(spark, [c[0] for c in MESSAGE_CASES])).collect()}
    for i, case in enumerate(MESSAGE_CASES):
        r = got[i]
        assert (r.status, r.artist, r.title, r.flag) == case[1:], case[0]


def test_every_file_is_a_run_of_its_own(spark):
    lines = _lines(spark, GOLDEN_LINES).union(_lines(spark, ["no line", *GOLDEN_LINES[4:6]], "b.txt"))
    lines = lines.union(_lines(spark, [*GOLDEN_LINES, "9,'A','S',x"], "c.txt"))
    got = {}
    for r in printed_rankings(lines).orderBy("source_file", "section", "rank").collect():
        got.setdefault((r.source_file, r.section), []).append((r.rank, r.key, r.value))
    assert {file for file, _ in got} == {"a.txt", "b.txt"}
    assert got["a.txt", "R0"][:4] == [(1, "LOVE", 4.0), (2, "NIGHT", 3.0), (3, "BABY", 2.0), (4, "TRAIN", 2.0)]
    assert len(got["a.txt", "R0"]) == 12 and got["a.txt", "R1"] == got["a.txt", "R0"]
    assert got["a.txt", "R2"][0] == (1, "ALPHA", 3.0) and (5, "GAMMA, JR.", 1.0) not in got["a.txt", "R3"]
    assert [(k, round(v, 6)) for _, k, v in got["a.txt", "R7"]] == [
        ("NIGHT TRAIN", 28.571429), ("LOVE LOVE ME", 14.285714), ("ROCK & ROLL LOVE", 14.285714)]
    # Without hits the share of hits among them is 0 / 0.
    assert got["b.txt", "R2"][:2] == [(1, "BETA", 1.0), (2, "Failure: ", 1.0)] and all(math.isnan(v) for _, _, v in got["b.txt", "R5"])
    assert "expected" in {k for _, k, _ in got["b.txt", "R0"]} and ("b.txt", "R3") not in got

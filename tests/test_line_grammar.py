"""The chart-line grammar on hand-made lines, including broken ones."""

from __future__ import annotations

from hitparade.operators.lines import tag_lines

# Made-up lines for this test, many deliberately broken: [line, status, entry]
# covering the prefix, quoting, white space and flag rules.
GRAMMAR_CASES = [
    ("1,'A','S',1", "ok", ("A", "S", 1)),
    ("1999,07,x,'A','S',0", "ok", ("A", "S", 0)),
    ("  1, 'A' , 'S' , 1", "ok", ("A", "S", 1)),
    ("1,'A, B',' S, T ',0", "ok", ("A, B", " S, T ", 0)),
    ("1,'','',0", "ok", ("", "", 0)),
    ("1,'A','S',10", "ok", ("A", "S", 1)),
    ("1,'A','S',01", "ok", ("A", "S", 0)),
    ("1,'A','S',7,junk", "ok", ("A", "S", 7)),
    ("x','A','S',1", "ok", ("A", "S", 1)),
    ("\ufeff1,'A','S',1", "ok", ("A", "S", 1)),
    ("", "malformed", None),
    ("id,artist,song,flag", "malformed", None),
    ("'A','S',1", "malformed", None),
    (",'A','S',1", "malformed", None),
    ("  ,'A','S',1", "malformed", None),
    ("1D,'A','S',1", "malformed", None),
    ("1,',A','S',1", "malformed", None),
    ("1,'A','DON'T',1", "malformed", None),
    ("1,'A','S',", "malformed", None),
    ("1,'A','S', ", "malformed", None),
    ("1,'A','S',D", "malformed", None),
    ("1,'A','S',x", "bad_flag", None),
    ("1,'A','S',-1", "bad_flag", None),
    ("1,'A','S','1'", "bad_flag", None),
    ("1,'A','S',\u0663", "bad_flag", None),
]


def test_grammar_cases(spark):
    lines = spark.createDataFrame(
        [(i, line) for i, (line, _, _) in enumerate(GRAMMAR_CASES)], "line_id long, value string"
    )
    got = {r.line_id: r for r in tag_lines(lines).collect()}
    for i, (line, status, entry) in enumerate(GRAMMAR_CASES):
        row = got[i]
        assert row.status == status, line
        assert row.raw == line
        if entry is None:
            assert (row.artist, row.title, row.flag) == (None, None, None), line
        else:
            assert (row.artist, row.title, row.flag) == entry, line

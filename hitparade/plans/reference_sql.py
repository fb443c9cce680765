"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant is one SELECT over views named after the tables
(``chart_entries``, ``chart_lines``, ``watch_terms``, ``stop_terms``) that
states what the job of the same name returns. The test suite runs them in
DuckDB and compares the results with the Spark jobs. They share the text
rules below, spelled in DuckDB's dialect (RE2 regular expressions).
"""

from __future__ import annotations

# The 29 punctuation characters deleted by cleaning, as in the Spark code.
_PUNCT = r"[\x21-\x29\x2B-\x2D\x2F\x3A-\x40\x5B-\x60\x7B\x7D\x7E]"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"
_NOT_WS_FLAG = r"[^\\D \t\n\x0B\f\r]"
_STOP = "('', 'THE', 'YOU', 'I', 'A', 'ME', 'TO', 'OF', 'MY', 'IN', 'AND', 'ON', 'IT', 'YOUR', 'BE', 'IS', 'FOR', 'I*M')"


def _clean(x: str) -> str:
    return f"regexp_replace({x}, '{_PUNCT}', '', 'g')"


def _words(x: str) -> str:
    return (
        f"(CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, ' '), ' ') END)"
    )


def _member_title(x: str) -> str:
    trimmed = rf"regexp_replace(replace({x}, ',', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return _clean(trimmed)


def _pct(num: str, den: str) -> str:
    return f"({num})::DOUBLE / nullif(({den}), 0)::DOUBLE * 100"


TITLE_WORDS = _words(_clean("title"))
MEMBER_WORDS = _words(_member_title("title"))

# The line grammar. RE2 has no atomic groups or possessive quantifiers, so the
# line is split the same way by hand: leading white space is dropped; if the
# character after the first quote is a comma, the prefix ends there;
# otherwise the prefix is the only one that lets the rest match.
_REST = rf"{_WS}*'([^']*)'{_WS}*,{_WS}*'([^']*)'{_WS}*,{_WS}*({_NOT_WS_FLAG})"
_WHOLE = rf"^[^']*[^\\D],{_REST}"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_LINE_STRIPPED = rf"regexp_replace(value, '^{_WS}+', '')"
_AFTER_FIRST_QUOTE_IS_COMMA = "(strpos(t, chr(39)) > 0 AND substr(t, strpos(t, chr(39)) + 1, 1) = ',')"
_LINES_MATCHED = f"""
  SELECT *,
         CASE WHEN {_AFTER_FIRST_QUOTE_IS_COMMA} THEN substr(t, strpos(t, chr(39)) + 2) ELSE t END AS rest,
         CASE WHEN {_AFTER_FIRST_QUOTE_IS_COMMA} THEN {_lit('^' + _REST)} ELSE {_lit(_WHOLE)} END AS pat
  FROM (SELECT *, {_LINE_STRIPPED} AS t FROM chart_lines)
"""
TAGGED_LINES = f"""
  SELECT line_id, source_file, value,
         CASE WHEN g3 = '' THEN 'malformed'
              WHEN regexp_matches(g3, '^[0-9]$') THEN 'ok' ELSE 'bad_flag' END AS status,
         g1, g2, g3
  FROM (SELECT *, regexp_extract(rest, pat, 1) AS g1, regexp_extract(rest, pat, 2) AS g2,
               regexp_extract(rest, pat, 3) AS g3
        FROM ({_LINES_MATCHED}))
"""
PARSED_LINES = f"""
  SELECT line_id, g1 AS artist, g2 AS title, CAST(g3 AS INTEGER) AS flag
  FROM ({TAGGED_LINES}) WHERE status = 'ok'
"""


def _report(entries: str) -> str:
    """R1 to R7 over an entries subquery with artist, title, flag."""
    return f"""
WITH e AS ({entries}),
tok AS (SELECT unnest({TITLE_WORDS}) AS word FROM e),
tc AS (SELECT word, count(*) AS n FROM tok GROUP BY word),
wc AS (SELECT * FROM tc WHERE word NOT IN {_STOP}),
r1 AS (SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
       FROM (SELECT * FROM wc ORDER BY n DESC, word LIMIT 15)),
ac AS (SELECT artist, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS h
       FROM e WHERE artist IS NOT NULL GROUP BY artist),
r2 AS (SELECT row_number() OVER (ORDER BY n DESC, artist) AS rank, artist, n
       FROM (SELECT * FROM ac ORDER BY n DESC, artist LIMIT 15)),
r3 AS (SELECT row_number() OVER (ORDER BY h DESC, artist) AS rank, artist, h AS n
       FROM (SELECT * FROM ac WHERE h > 0 ORDER BY h DESC, artist LIMIT 15)),
held AS (SELECT r1.word, count(*) AS ne, count(*) FILTER (WHERE e.flag = 1) AS nh
         FROM r1 JOIN e ON list_contains({_words(_member_title('e.title'))}, r1.word)
         GROUP BY r1.word),
hit_titles AS (SELECT count(DISTINCT title) AS c FROM e WHERE flag = 1),
titles AS (SELECT count(DISTINCT title) AS c FROM e),
vocab AS (SELECT count(*) AS c FROM tc),
r6 AS (SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
       FROM (SELECT * FROM tc ORDER BY n DESC, word LIMIT 15)),
th AS (SELECT title, count(*) AS n FROM e WHERE flag = 1 AND title IS NOT NULL GROUP BY title),
r7 AS (SELECT row_number() OVER (ORDER BY n DESC, title) AS rank, title, n
       FROM (SELECT * FROM th ORDER BY n DESC, title LIMIT 15))
SELECT 'R1' AS section, rank::INTEGER AS rank, word AS key, n::BIGINT AS n, NULL::DOUBLE AS pct FROM r1
UNION ALL SELECT 'R2', rank, artist, n, NULL FROM r2
UNION ALL SELECT 'R3', rank, artist, n, NULL FROM r3
UNION ALL SELECT 'R4', r1.rank, r1.word, r1.n, {_pct('coalesce(held.nh, 0)', 'coalesce(held.ne, 0)')}
          FROM r1 LEFT JOIN held USING (word)
UNION ALL SELECT 'R5', r1.rank, r1.word, r1.n, {_pct('coalesce(held.nh, 0)', '(SELECT c FROM hit_titles)')}
          FROM r1 LEFT JOIN held USING (word)
UNION ALL SELECT 'R6', rank, word, n, {_pct('n', '(SELECT c FROM vocab)')} FROM r6
UNION ALL SELECT 'R7', rank, title, n, {_pct('n', '(SELECT c FROM titles)')} FROM r7
"""


def _report_by_chart() -> str:
    """R1 to R7 for every chart_code of chart_entries."""
    def top(source: str, key: str, value: str, where: str = "TRUE") -> str:
        return (f"SELECT * FROM (SELECT chart_code, {key}, {value} AS n, row_number() OVER "
                f"(PARTITION BY chart_code ORDER BY {value} DESC, {key}) AS rank FROM {source} "
                f"WHERE {where}) WHERE rank <= 15")
    return f"""
WITH e AS (SELECT chart_code, artist, title, flag FROM chart_entries),
tok AS (SELECT chart_code, unnest({TITLE_WORDS}) AS word FROM e),
tc AS (SELECT chart_code, word, count(*) AS n FROM tok GROUP BY ALL),
ac AS (SELECT chart_code, artist, count(*) AS c, count(*) FILTER (WHERE flag = 1) AS h
       FROM e WHERE artist IS NOT NULL GROUP BY ALL),
th AS (SELECT chart_code, title, count(*) AS c FROM e WHERE flag = 1 AND title IS NOT NULL GROUP BY ALL),
hc AS (SELECT chart_code, word, count(*) AS ne, count(*) FILTER (WHERE flag = 1) AS nh
       FROM (SELECT chart_code, flag, unnest(list_distinct({MEMBER_WORDS})) AS word FROM e) GROUP BY ALL),
tot AS (SELECT chart_code, count(DISTINCT title) AS titles,
               count(DISTINCT title) FILTER (WHERE flag = 1) AS hit_titles FROM e GROUP BY chart_code),
voc AS (SELECT chart_code, count(*) AS vocab FROM tc GROUP BY chart_code),
r1 AS ({top('tc', 'word', 'n', f'word NOT IN {_STOP}')}),
r2 AS ({top('ac', 'artist', 'c')}),
r3 AS ({top('ac', 'artist', 'h', 'h > 0')}),
r6 AS ({top('tc', 'word', 'n')}),
r7 AS ({top('th', 'title', 'c')})
SELECT chart_code, 'R1' AS section, rank::INTEGER AS rank, word AS key, n::BIGINT AS n, NULL::DOUBLE AS pct FROM r1
UNION ALL SELECT chart_code, 'R2', rank, artist, n, NULL FROM r2
UNION ALL SELECT chart_code, 'R3', rank, artist, n, NULL FROM r3
UNION ALL SELECT r1.chart_code, 'R4', r1.rank, r1.word, r1.n, {_pct('coalesce(hc.nh, 0)', 'coalesce(hc.ne, 0)')}
          FROM r1 LEFT JOIN hc USING (chart_code, word)
UNION ALL SELECT r1.chart_code, 'R5', r1.rank, r1.word, r1.n, {_pct('coalesce(hc.nh, 0)', 'tot.hit_titles')}
          FROM r1 LEFT JOIN hc USING (chart_code, word) JOIN tot USING (chart_code)
UNION ALL SELECT chart_code, 'R6', rank, word, n, {_pct('n', 'voc.vocab')} FROM r6 JOIN voc USING (chart_code)
UNION ALL SELECT chart_code, 'R7', rank, title, n, {_pct('n', 'tot.titles')} FROM r7 JOIN tot USING (chart_code)
"""


def _ranked_words(entries: str) -> str:
    return f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest({TITLE_WORDS}) AS word FROM ({entries}))
      WHERE word NOT IN {_STOP} GROUP BY word)
"""


def _term_counts(terms: str) -> str:
    return f"""
WITH t AS ({terms}),
held AS (SELECT unnest(list_distinct({MEMBER_WORDS})) AS word, flag FROM chart_entries),
c AS (SELECT word, count(*) AS n_entries, count(*) FILTER (WHERE flag = 1) AS n_hits
      FROM held WHERE word IN (SELECT word FROM t) GROUP BY word)
SELECT t.word, coalesce(c.n_entries, 0)::BIGINT AS n_entries, coalesce(c.n_hits, 0)::BIGINT AS n_hits
FROM t LEFT JOIN c USING (word)
"""


_WATCH = "SELECT DISTINCT word FROM watch_terms WHERE word IS NOT NULL"
_HIT_TITLES = "(SELECT count(DISTINCT title) FROM chart_entries WHERE flag = 1)"

FILTER_HITS = "SELECT * FROM chart_entries WHERE flag = 1"

NORMALIZE_TITLES = f"SELECT entry_id, title, {_clean('title')} AS clean_title FROM chart_entries"

NORMALIZE_TITLES_TRIMMED = (
    f"SELECT entry_id, title, {_member_title('title')} AS member_title FROM chart_entries"
)

TOKENIZE_TITLES = f"""
SELECT entry_id, generate_subscripts(w, 1)::INTEGER AS pos, unnest(w) AS word
FROM (SELECT entry_id, {TITLE_WORDS} AS w FROM chart_entries)
"""

REMOVE_STOP_WORDS = f"SELECT * FROM ({TOKENIZE_TITLES}) WHERE word NOT IN {_STOP}"

ENTRIES_WITH_WORD = f"SELECT * FROM chart_entries WHERE list_contains({MEMBER_WORDS}, 'LOVE')"

TOKEN_COUNTS = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({TITLE_WORDS}) AS word FROM chart_entries)
GROUP BY word
"""

WORD_COUNTS = f"SELECT * FROM ({TOKEN_COUNTS}) WHERE word NOT IN {_STOP}"

CUSTOM_STOP_WORD_COUNTS = f"""
SELECT * FROM ({TOKEN_COUNTS})
WHERE word NOT IN (SELECT word FROM stop_terms WHERE word IS NOT NULL)
"""

ARTIST_COUNTS = "SELECT artist, count(*) AS n FROM chart_entries WHERE artist IS NOT NULL GROUP BY artist"

ARTIST_HIT_COUNTS = (
    "SELECT artist, count(*) AS n FROM chart_entries "
    "WHERE artist IS NOT NULL AND flag = 1 GROUP BY artist"
)

ARTIST_HIT_RATE = f"""
SELECT artist, n_entries, n_hits, {_pct('n_hits', 'n_entries')} AS pct
FROM (SELECT artist, count(*) AS n_entries, count(*) FILTER (WHERE flag = 1) AS n_hits
      FROM chart_entries WHERE artist IS NOT NULL GROUP BY artist)
"""

TITLE_HIT_COUNTS = (
    "SELECT title, count(*) AS n FROM chart_entries "
    "WHERE title IS NOT NULL AND flag = 1 GROUP BY title"
)

DISTINCT_TITLES = "SELECT count(DISTINCT title) AS n FROM chart_entries"

DISTINCT_HIT_TITLES = "SELECT count(DISTINCT title) AS n FROM chart_entries WHERE flag = 1"

VOCABULARY_SIZE = f"SELECT count(*) AS n FROM ({TOKEN_COUNTS})"

CHART_TOTALS = f"""
SELECT (SELECT count(*) FROM chart_entries) AS n_entries,
       (SELECT count(*) FROM chart_entries WHERE flag = 1) AS n_hits,
       ({DISTINCT_TITLES}) AS n_titles,
       ({DISTINCT_HIT_TITLES}) AS n_hit_titles,
       (SELECT coalesce(sum(n), 0) FROM ({TOKEN_COUNTS}))::BIGINT AS n_tokens,
       ({VOCABULARY_SIZE}) AS n_vocabulary
"""

SHARED_TITLES = """
SELECT title, count(DISTINCT artist) AS n_artists, count(*) AS n_entries,
       count(*) FILTER (WHERE flag = 1) AS n_hits
FROM chart_entries WHERE title IS NOT NULL AND artist IS NOT NULL
GROUP BY title HAVING count(DISTINCT artist) >= 2
"""

WORD_ENTRY_COUNTS = f"SELECT word, n_entries FROM ({_term_counts(_WATCH)})"

WORD_HIT_COUNTS = f"SELECT word, n_hits FROM ({_term_counts(_WATCH)})"

WATCH_TERM_HIT_RATES = f"""
SELECT word, n_entries, n_hits, {_pct('n_hits', 'n_entries')} AS rate,
       {_pct('n_hits', _HIT_TITLES)} AS share
FROM ({_term_counts(_WATCH)})
"""

WORD_HIT_RATE_ALL = f"""
SELECT c.word, wc.n, c.n_entries, c.n_hits, {_pct('c.n_hits', 'c.n_entries')} AS rate,
       {_pct('c.n_hits', _HIT_TITLES)} AS share
FROM ({_term_counts(f'SELECT word FROM ({WORD_COUNTS})')}) AS c JOIN ({WORD_COUNTS}) AS wc USING (word)
"""

_ENTRIES = "SELECT artist, title, flag FROM chart_entries"

CHART_REPORT = _report(_ENTRIES)

CHART_REPORT_BY_CHART = _report_by_chart()


def _section(name: str, key: str) -> str:
    cols = f"rank, key AS {key}, n" + ("" if name in ("R1", "R2", "R3") else ", pct")
    return f"SELECT {cols} FROM ({CHART_REPORT}) WHERE section = '{name}'"


TOP_WORDS = _section("R1", "word")
TOP_ARTISTS = _section("R2", "artist")
TOP_HIT_ARTISTS = _section("R3", "artist")
WORD_HIT_RATE = _section("R4", "word")
WORD_HIT_SHARE = _section("R5", "word")
TOKEN_VOCABULARY_RATIO = _section("R6", "word")
TITLE_HIT_RATIO = _section("R7", "title")

RANKED_WORD_COUNTS = _ranked_words(_ENTRIES)

YEARLY_TOP_WORDS = f"""
SELECT year, rank, word, n FROM (
  SELECT year, word, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, word)::INTEGER AS rank
  FROM (SELECT year, word, count(*) AS n
        FROM (SELECT year(chart_week)::INTEGER AS year, unnest({TITLE_WORDS}) AS word FROM chart_entries)
        WHERE word NOT IN {_STOP} GROUP BY year, word))
WHERE rank <= 15
"""

YEARLY_TOP_ARTISTS = """
SELECT year, rank, artist, n FROM (
  SELECT year, artist, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, artist)::INTEGER AS rank
  FROM (SELECT year(chart_week)::INTEGER AS year, artist, count(*) AS n
        FROM chart_entries WHERE artist IS NOT NULL GROUP BY year, artist))
WHERE rank <= 15
"""

TAG_CHART_LINES = f"""
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN g1 END AS artist,
       CASE WHEN status = 'ok' THEN g2 END AS title,
       CASE WHEN status = 'ok' THEN CAST(g3 AS INTEGER) END AS flag,
       value AS raw
FROM ({TAGGED_LINES})
"""

PARSE_CHART_LINES = PARSED_LINES

PARSE_LINES_KEEP_FAILURES = f"""
SELECT line_id,
       CASE WHEN status = 'ok' THEN g1 ELSE 'Failure: ' END AS artist,
       CASE WHEN status = 'ok' THEN g2 ELSE status END AS title,
       CASE WHEN status = 'ok' THEN CAST(g3 AS INTEGER) ELSE -1 END AS flag
FROM ({TAGGED_LINES})
"""

LINE_STATUS_SUMMARY = f"""
SELECT source_file, status, count(*) AS n FROM ({TAGGED_LINES}) GROUP BY source_file, status
"""

CHART_REPORT_FROM_LINES = _report(f"SELECT artist, title, flag FROM ({PARSED_LINES})")

WORD_LIST_FROM_LINES = _ranked_words(f"SELECT title FROM ({PARSED_LINES})")

ENTRY_QUALITY_CHECK = """
WITH d AS (SELECT DISTINCT * FROM chart_entries),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY chart_code, chart_week, position ORDER BY loaded_at DESC, entry_id DESC) AS rn
         FROM d) WHERE rn = 1)
SELECT rule, n FROM (
  SELECT 'null_artist' AS rule, count(*) FILTER (WHERE artist IS NULL) AS n FROM chart_entries
  UNION ALL SELECT 'null_title', count(*) FILTER (WHERE title IS NULL) FROM chart_entries
  UNION ALL SELECT 'null_flag', count(*) FILTER (WHERE flag IS NULL) FROM chart_entries
  UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE flag IS NOT NULL AND flag NOT IN (0, 1)) FROM chart_entries
  UNION ALL SELECT 'padded_artist', count(*) FILTER (WHERE artist LIKE ' %' OR artist LIKE '% ') FROM chart_entries
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM chart_entries) - (SELECT count(*) FROM d)
  UNION ALL SELECT 'superseded', (SELECT count(*) FROM d) - (SELECT count(*) FROM kept)
  UNION ALL SELECT 'late_load', count(*) FILTER (
      WHERE loaded_at > CAST(chart_week AS TIMESTAMP) + INTERVAL 56 DAY) FROM chart_entries)
"""

LATEST_CHART_POSITIONS = """
SELECT entry_id, chart_code, chart_week, position, artist, title, flag, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY chart_code, chart_week, position ORDER BY loaded_at DESC, entry_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM chart_entries))
WHERE rn = 1
"""

CHART_RUNS = f"""
WITH cur AS ({LATEST_CHART_POSITIONS}),
w AS (SELECT chart_code, artist, title,
             floor(datediff('day', DATE '1970-01-03', chart_week) / 7) AS week_no,
             min(chart_week) AS f, max(chart_week) AS l
      FROM cur WHERE artist IS NOT NULL AND title IS NOT NULL AND chart_week IS NOT NULL
      GROUP BY ALL),
i AS (SELECT *, week_no - row_number() OVER (PARTITION BY chart_code, artist, title ORDER BY week_no) AS island
      FROM w)
SELECT chart_code, artist, title, min(f) AS first_week, max(l) AS last_week, count(*) AS weeks
FROM i GROUP BY chart_code, artist, title, island
"""

ARTIST_NUMBER_ONE_RUNS = f"""
WITH cur AS ({LATEST_CHART_POSITIONS}),
w AS (SELECT chart_code, artist, floor(datediff('day', DATE '1970-01-03', chart_week) / 7) AS week_no
      FROM cur WHERE flag = 1 AND artist IS NOT NULL AND chart_week IS NOT NULL
      GROUP BY ALL),
i AS (SELECT *, week_no - row_number() OVER (PARTITION BY chart_code, artist ORDER BY week_no) AS island
      FROM w),
r AS (SELECT chart_code, artist, count(*) AS weeks FROM i GROUP BY chart_code, artist, island)
SELECT chart_code, artist, sum(weeks)::BIGINT AS hit_weeks, max(weeks) AS longest_run
FROM r GROUP BY chart_code, artist
"""

RESENT_FILE_CHECK = r"""
WITH t AS (SELECT source_file, line_no, value, arrived_at,
                  ends_with(source_file, '.resend.txt') AS resend,
                  regexp_replace(source_file, '\.resend\.txt$', '.txt') AS original_file
           FROM chart_lines),
r AS (SELECT * FROM t WHERE resend),
o AS (SELECT * FROM t WHERE NOT resend AND original_file IN (SELECT original_file FROM r)),
rf AS (SELECT source_file, original_file, max(arrived_at) AS arrived_at, count(*) AS n_lines
       FROM r GROUP BY source_file, original_file),
orig AS (SELECT original_file, max(arrived_at) AS original_arrived_at, count(*) AS n_original_lines
         FROM o GROUP BY original_file),
rc AS (SELECT source_file, line_no, value, count(*) AS c FROM r GROUP BY ALL),
oc AS (SELECT rf.source_file, o.line_no, o.value, count(*) AS c
       FROM o JOIN rf USING (original_file) GROUP BY ALL),
mm AS (SELECT coalesce(rc.source_file, oc.source_file) AS source_file,
              count(*) FILTER (WHERE coalesce(rc.c, 0) <> coalesce(oc.c, 0)) AS mismatched
       FROM rc FULL OUTER JOIN oc
         ON rc.source_file = oc.source_file AND rc.line_no = oc.line_no AND rc.value = oc.value
       GROUP BY 1)
SELECT rf.source_file,
       CASE WHEN orig.n_original_lines IS NOT NULL THEN rf.original_file END AS original_file,
       rf.arrived_at, orig.original_arrived_at, rf.n_lines,
       coalesce(orig.n_original_lines, 0) AS n_original_lines,
       (orig.n_original_lines IS NOT NULL AND coalesce(mm.mismatched, 0) = 0) AS identical
FROM rf LEFT JOIN orig USING (original_file) LEFT JOIN mm USING (source_file)
"""

# Every reference query by the name of the job it states.
REFERENCE_SQL: dict[str, str] = {
    "filter_hits": FILTER_HITS,
    "normalize_titles": NORMALIZE_TITLES,
    "normalize_titles_trimmed": NORMALIZE_TITLES_TRIMMED,
    "tokenize_titles": TOKENIZE_TITLES,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "entries_with_word": ENTRIES_WITH_WORD,
    "word_counts": WORD_COUNTS,
    "token_counts": TOKEN_COUNTS,
    "custom_stop_word_counts": CUSTOM_STOP_WORD_COUNTS,
    "artist_counts": ARTIST_COUNTS,
    "artist_hit_counts": ARTIST_HIT_COUNTS,
    "artist_hit_rate": ARTIST_HIT_RATE,
    "title_hit_counts": TITLE_HIT_COUNTS,
    "distinct_titles": DISTINCT_TITLES,
    "distinct_hit_titles": DISTINCT_HIT_TITLES,
    "vocabulary_size": VOCABULARY_SIZE,
    "chart_totals": CHART_TOTALS,
    "shared_titles": SHARED_TITLES,
    "word_entry_counts": WORD_ENTRY_COUNTS,
    "word_hit_counts": WORD_HIT_COUNTS,
    "watch_term_hit_rates": WATCH_TERM_HIT_RATES,
    "word_hit_rate_all": WORD_HIT_RATE_ALL,
    "top_words": TOP_WORDS,
    "top_artists": TOP_ARTISTS,
    "top_hit_artists": TOP_HIT_ARTISTS,
    "word_hit_rate": WORD_HIT_RATE,
    "word_hit_share": WORD_HIT_SHARE,
    "token_vocabulary_ratio": TOKEN_VOCABULARY_RATIO,
    "title_hit_ratio": TITLE_HIT_RATIO,
    "ranked_word_counts": RANKED_WORD_COUNTS,
    "chart_report": CHART_REPORT,
    "chart_report_by_chart": CHART_REPORT_BY_CHART,
    "yearly_top_words": YEARLY_TOP_WORDS,
    "yearly_top_artists": YEARLY_TOP_ARTISTS,
    "tag_chart_lines": TAG_CHART_LINES,
    "parse_chart_lines": PARSE_CHART_LINES,
    "parse_lines_keep_failures": PARSE_LINES_KEEP_FAILURES,
    "line_status_summary": LINE_STATUS_SUMMARY,
    "chart_report_from_lines": CHART_REPORT_FROM_LINES,
    "word_list_from_lines": WORD_LIST_FROM_LINES,
    "entry_quality_check": ENTRY_QUALITY_CHECK,
    "latest_chart_positions": LATEST_CHART_POSITIONS,
    "chart_runs": CHART_RUNS,
    "artist_number_one_runs": ARTIST_NUMBER_ONE_RUNS,
    "resent_file_check": RESENT_FILE_CHECK,
}

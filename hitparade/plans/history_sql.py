"""Reference SQL for jobs over the chart's history, written for DuckDB over the same tables.

Each constant is one SELECT that states what the job of the same name returns;
the test suite compares both.
"""

from __future__ import annotations

from hitparade.plans.reference_sql import _STOP, LATEST_CHART_POSITIONS, MEMBER_WORDS

CHART_SLOT_VERSIONS = """
SELECT chart_code, chart_week, position,
       row_number() OVER slot AS version,
       entry_id, artist, title, flag, loaded_at AS valid_from, lead(loaded_at) OVER slot AS valid_to
FROM (SELECT DISTINCT * FROM chart_entries)
WINDOW slot AS (PARTITION BY chart_code, chart_week, position ORDER BY loaded_at, entry_id)
"""

WEEKLY_CHART_MOVEMENT = f"""
WITH cur AS ({LATEST_CHART_POSITIONS}),
weeks AS (SELECT chart_code, artist, title, chart_week, min(position) AS best
          FROM cur WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY ALL),
song AS (SELECT w.chart_code, w.artist, w.title, w.chart_week, p.best AS last_week,
                min(w.best) OVER so_far AS peak, count(*) OVER so_far AS weeks_on_chart
         FROM weeks w LEFT JOIN weeks p
           ON p.chart_code = w.chart_code AND p.artist = w.artist AND p.title = w.title AND p.chart_week = w.chart_week - 7
         WINDOW so_far AS (PARTITION BY w.chart_code, w.artist, w.title ORDER BY w.chart_week))
SELECT c.chart_code, c.chart_week, c.position, c.artist, c.title, last_week, peak, weeks_on_chart,
       CASE WHEN weeks_on_chart IS NULL THEN NULL WHEN weeks_on_chart = 1 THEN 'new' WHEN last_week IS NULL THEN 're-entry'
            WHEN c.position < last_week THEN 'up' WHEN c.position > last_week THEN 'down' ELSE 'same' END AS movement
FROM cur c LEFT JOIN song s
  ON s.chart_code = c.chart_code AND s.chart_week = c.chart_week AND s.artist = c.artist AND s.title = c.title
"""

TIME_TO_CHART_EXIT = f"""
WITH cur AS ({LATEST_CHART_POSITIONS}),
latest AS (SELECT chart_code, max(chart_week) AS latest FROM cur GROUP BY chart_code),
song AS (SELECT chart_code, count(DISTINCT chart_week) AS weeks, max(chart_week) AS last_week
         FROM cur WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY chart_code, artist, title),
duration AS (SELECT chart_code, weeks, count(*) AS n, count(*) FILTER (WHERE last_week < latest) AS n_exits
             FROM song JOIN latest USING (chart_code) GROUP BY chart_code, weeks),
risk AS (SELECT *, sum(n) OVER (PARTITION BY chart_code ORDER BY weeks DESC)::BIGINT AS at_risk FROM duration)
SELECT chart_code, weeks, at_risk, n_exits, survival
FROM (SELECT *, product(1 - n_exits / at_risk) OVER (PARTITION BY chart_code ORDER BY weeks) AS survival FROM risk)
WHERE n_exits > 0
"""

WORD_HIT_ODDS_WITHIN_ARTIST = f"""
WITH song AS (SELECT artist, title, coalesce(max((flag = 1)::INTEGER), 0) AS hit
              FROM chart_entries WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY artist, title),
artist AS (SELECT artist, count(*) AS m, sum(hit) AS hits FROM song GROUP BY artist),
held AS (SELECT artist, word, count(*) AS songs, sum(hit) AS a
         FROM (SELECT artist, hit, unnest(list_distinct({MEMBER_WORDS})) AS word FROM song)
         WHERE word NOT IN {_STOP} GROUP BY artist, word),
cell AS (SELECT word, songs, a, songs - a AS b, hits - a AS c, m - songs - (hits - a) AS d, m
         FROM held JOIN artist USING (artist))
SELECT word, sum(songs)::BIGINT AS n_songs, sum(a)::BIGINT AS n_hit_songs,
       sum(a * d / m) / nullif(sum(b * c / m), 0) AS odds_ratio
FROM cell GROUP BY word
"""

HISTORY_SQL: dict[str, str] = {
    "chart_slot_versions": CHART_SLOT_VERSIONS,
    "weekly_chart_movement": WEEKLY_CHART_MOVEMENT,
    "time_to_chart_exit": TIME_TO_CHART_EXIT,
    "word_hit_odds_within_artist": WORD_HIT_ODDS_WITHIN_ARTIST,
}

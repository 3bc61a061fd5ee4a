"""DuckDB SQL equivalents of the exact (non-approximate) `chart_months` queries."""

from tunemill.sources.parsing_sql import ENTRIES_CTE

CHART_TOP_DANCEABLE = f"""
WITH {ENTRIES_CTE},
tracks AS (
    SELECT country, month_start, track_id, min(song) AS song, max(danceability) AS danceability,
        min(daily_rank) AS best_rank, count(*) AS chart_days
    FROM last_entries WHERE danceability IS NOT NULL GROUP BY ALL)
SELECT country, month_start, row_number() OVER (
        PARTITION BY country, month_start ORDER BY danceability DESC, track_id)::INTEGER AS place,
    track_id, song, danceability, best_rank, chart_days
FROM tracks QUALIFY place <= 5"""

CHART_MONTH_TREND = f"""
WITH {ENTRIES_CTE},
months AS (
    SELECT country, month_start, count(*) AS entries, avg(danceability) AS avg_danceability
    FROM last_entries WHERE danceability IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT o.avg_danceability FROM months o WHERE o.country = m.country
        AND o.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_avg,
    (SELECT o.avg_danceability FROM months o WHERE o.country = 'GLOBAL'
        AND o.month_start = m.month_start) AS global_avg,
    (SELECT avg(danceability) FROM last_entries e WHERE e.country = m.country
        AND e.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
    ) AS three_month_avg
FROM months m"""

CHART_COUNTRY_OVERLAP = f"""
WITH {ENTRIES_CTE},
charted AS (
    SELECT *, count(*) OVER (PARTITION BY month_start, country) AS tracks
    FROM (SELECT DISTINCT month_start, country, track_id FROM entries WHERE country <> 'GLOBAL'))
SELECT month_start, a.country AS country_a, b.country AS country_b,
    a.tracks AS tracks_a, b.tracks AS tracks_b, count(*) AS shared_tracks,
    count(*) / (a.tracks + b.tracks - count(*)) AS similarity
FROM charted a JOIN charted b USING (month_start, track_id)
WHERE a.country < b.country GROUP BY 1, 2, 3, 4, 5"""

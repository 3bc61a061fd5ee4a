"""DuckDB SQL equivalents of the `chart_stats` queries."""

from tunemill.sources.parsing_sql import REPORT_ROWS_CTE

STATS_AGGREGATES = """count(*) AS line_count,
    first(song ORDER BY danceability DESC, song) AS top_song,
    max(danceability)::DOUBLE AS max_danceability,
    avg(danceability) AS avg_danceability"""

CHART_STATS = f"""
WITH {REPORT_ROWS_CTE}
SELECT country, chart_year, chart_month, {STATS_AGGREGATES} FROM report_rows GROUP BY ALL"""

CHART_STATS_ROLLUP = f"""
WITH {REPORT_ROWS_CTE}
SELECT CASE WHEN country IS NULL THEN 'all' WHEN chart_year IS NULL THEN 'country'
        WHEN chart_month IS NULL THEN 'year' ELSE 'month' END AS grain,
    country, chart_year, chart_month, count(DISTINCT song) AS distinct_songs, {STATS_AGGREGATES}
FROM report_rows GROUP BY ROLLUP (country, chart_year, chart_month) HAVING count(*) > 0"""

"""DuckDB SQL equivalent of the `chart_table` query."""

from tunemill.sources.parsing_sql import ENTRIES_CTE

CHART_ENTRIES_UPSERT = f"""
WITH {ENTRIES_CTE}
SELECT country, snapshot_date, track_id, song, artists, daily_rank, danceability, delivered_at
FROM last_entries"""

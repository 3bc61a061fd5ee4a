"""DuckDB SQL equivalents of the queries in `history`."""

from tunemill.sources.parsing_sql import mean

MEAN_AGGREGATES = f"{mean('danceability')}, {mean('tempo')}, {mean('acousticness')}"

HISTORY_HOURLY_MEANS = f"""
SELECT listener, play_date, play_hour, count(*) AS plays, {MEAN_AGGREGATES}
FROM listening_history GROUP BY ALL"""

HISTORY_BULK_LOOKUP = f"""
SELECT request_id, count(play_time) AS plays,
    coalesce(list(song ORDER BY play_time DESC) FILTER (song IS NOT NULL), []) AS song_list,
    {MEAN_AGGREGATES}
FROM history_requests LEFT JOIN listening_history USING (listener, play_date, play_hour)
GROUP BY request_id"""

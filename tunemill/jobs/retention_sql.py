"""DuckDB SQL equivalents of the `retention` queries."""

from tunemill.jobs.retention import CUT_OFFS, LISTENERS_TO_ERASE
from tunemill.sources.parsing_sql import PLAYS_CTE, parse_date_sql

HISTORY_EXPIRE_OLD_PLAYS = f"""
WITH plays AS (
    SELECT *, coalesce({parse_date_sql("play_date")}, written_at::DATE) AS play_day,
        play_day < DATE '{CUT_OFFS[-1]}' AS expired
    FROM listening_history)
SELECT song, date_trunc('month', play_day)::DATE AS month_start,
    count(*) FILTER (expired) AS expired_plays,
    avg(danceability::DOUBLE) FILTER (expired AND isfinite(danceability)) AS expired_danceability,
    count(*) FILTER (NOT expired) AS kept_plays
FROM plays GROUP BY ALL"""

HISTORY_ERASE_LISTENERS = f"""
WITH {PLAYS_CTE},
owned(source_table, row_day, listener) AS (
    SELECT 'listening_history', play_date, listener FROM listening_history
    UNION ALL SELECT 'history_requests', play_date, listener FROM history_requests
    UNION ALL SELECT 'play_messages', received_at::DATE::VARCHAR, listener FROM messages)
SELECT source_table, row_day, count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT listener) FILTER (NOT erased) AS listeners_after
FROM (SELECT *, coalesce(listener IN {LISTENERS_TO_ERASE}, false) AS erased FROM owned)
GROUP BY ALL"""

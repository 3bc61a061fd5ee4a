"""DuckDB SQL equivalents of the queries in `usage`."""

from tunemill.plans.listening_sql import TRANSITION_CTES
from tunemill.sources.parsing_sql import PLAYS_CTE

CONCURRENT_LISTENERS = f"""
WITH {TRANSITION_CTES},
lengths AS (
    SELECT song_name AS song, first(duration_ms ORDER BY song_id DESC) AS duration_ms
    FROM songs GROUP BY song_name),
moments AS (
    SELECT *, date_trunc('minute', received_at) + to_minutes(unnest(range(31))) AS minute_start
    FROM linked JOIN lengths USING (song) WHERE duration_ms > 0)
SELECT minute_start, count(DISTINCT listener) AS listeners
FROM moments
WHERE received_at <= minute_start AND minute_start
    < received_at + least(to_milliseconds(duration_ms), pause_after, INTERVAL 30 MINUTE)
GROUP BY minute_start"""

SHARED_ACCOUNTS = f"""
WITH {PLAYS_CTE},
days AS (
    SELECT listener, count(DISTINCT hour(received_at))::INTEGER AS busy_hours
    FROM delivered_plays GROUP BY listener, received_at::DATE)
SELECT listener, count(*) AS active_days, count(*) FILTER (busy_hours >= 20) AS restless_days,
    max(busy_hours) AS most_hours
FROM days GROUP BY listener HAVING restless_days > 0"""

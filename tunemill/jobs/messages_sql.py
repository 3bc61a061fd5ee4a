"""DuckDB SQL equivalents of the `messages` queries."""

from tunemill.sources.parsing_sql import PLAYS_CTE

PLAY_MESSAGE_VALIDATION = f"""
WITH {PLAYS_CTE}
SELECT DISTINCT partition_id, msg_offset, m.verdict,
    p.play_id, p.listener, p.song, p.play_time, p.play_hour, p.play_date
FROM messages m LEFT JOIN distinct_plays p USING (partition_id, msg_offset)"""

PUBLISH_PLAY_MESSAGES = (
    "SELECT play_id, listener, song, play_time FROM listening_history"
)

REPUBLISH_UNTIMED_MESSAGES = f"""
WITH {PLAYS_CTE}
SELECT DISTINCT partition_id, msg_offset, play_id, listener, song,
    strftime(received_at, '%Y-%m-%d %I:%M') AS play_time
FROM messages WHERE listener IS NOT NULL AND song IS NOT NULL AND verdict <> 'ok'"""

"""DuckDB SQL equivalents of the `history_table` queries."""

from tunemill.schemas import AUDIO_FEATURES, HISTORY_SCHEMA
from tunemill.sources.parsing_sql import JOINED_PLAYS_CTE

HISTORY_COLUMNS = ", ".join(HISTORY_SCHEMA)
KEY = "listener, play_date, play_hour, play_time"

HISTORY_TABLE_CREATE = f"SELECT {HISTORY_COLUMNS} FROM listening_history"

HISTORY_BACKFILL_MERGE = f"""
WITH {JOINED_PLAYS_CTE}
SELECT {KEY},
    CASE WHEN h.written_at IS NULL THEN 'inserted'
        WHEN h.written_at > p.received_at THEN 'kept' ELSE 'replaced' END AS outcome,
    h.song AS old_song,
    if(outcome = 'kept', h.song, p.song) AS song,
    if(outcome = 'kept', h.danceability, p.danceability) AS danceability,
    greatest(h.written_at, p.received_at) AS written_at
FROM winning_plays p LEFT JOIN listening_history h USING ({KEY})"""

HISTORY_FEATURE_REFRESH = f"""
SELECT {KEY}, song,
    {" + ".join(f"(h.{name} IS DISTINCT FROM s.{name})::INTEGER" for name in AUDIO_FEATURES)}
        AS changed_features,
    h.danceability AS old_danceability, s.danceability AS new_danceability
FROM listening_history h JOIN songs s ON song = song_name
    AND h.artists IS NOT DISTINCT FROM s.artists AND h.album_name IS NOT DISTINCT FROM s.album_name
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY song_id DESC) = 1 AND changed_features > 0"""

"""DuckDB SQL equivalents of the queries in `listening`."""

from tunemill.sources.parsing_sql import PLAYS_CTE, mean

ORDER_BY_ARRIVAL = "ORDER BY received_at, partition_id, msg_offset"
TRANSITION_CTES = f"""{PLAYS_CTE},
linked AS (
    SELECT *, lead(song) OVER own AS next_song,
        lead(received_at) OVER own - received_at AS pause_after,
        received_at - lag(received_at) OVER own AS pause_before
    FROM original_plays WINDOW own AS (PARTITION BY listener {ORDER_BY_ARRIVAL})),
steps AS (
    SELECT song, next_song, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY song) AS next_share
    FROM linked WHERE song <> next_song AND pause_after <= INTERVAL 30 MINUTE
    GROUP BY song, next_song)"""

LISTENING_SESSIONS = f"""
WITH {TRANSITION_CTES},
ratings AS (
    SELECT song_name AS song, first(danceability ORDER BY song_id DESC) AS danceability
    FROM songs GROUP BY song_name),
numbered AS (
    SELECT *, count(*) FILTER (pause_before > INTERVAL 30 MINUTE) OVER (
        PARTITION BY listener {ORDER_BY_ARRIVAL}) AS session_no
    FROM linked)
SELECT listener, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS plays, count(DISTINCT song) AS distinct_songs,
    first(song {ORDER_BY_ARRIVAL}) AS first_song, last(song {ORDER_BY_ARRIVAL}) AS last_song,
    {mean("danceability")}
FROM numbered LEFT JOIN ratings USING (song) GROUP BY listener, session_no"""

SONG_SKIP_RATES = f"""
WITH {TRANSITION_CTES}
SELECT song, count(*) AS plays, count(*) FILTER (pause_after <= INTERVAL 30 MINUTE) AS judged,
    count(*) FILTER (pause_after < INTERVAL 30 SECOND) AS skipped,
    skipped / nullif(judged, 0) AS skip_rate
FROM linked GROUP BY song"""

SONG_FOLLOWERS = f"""
WITH {TRANSITION_CTES}
SELECT song,
    row_number() OVER (PARTITION BY song ORDER BY transitions DESC, next_song)::INTEGER AS place,
    next_song, transitions, next_share
FROM steps QUALIFY place <= 3"""

SONG_FLOW_RANK = f"""
WITH RECURSIVE {TRANSITION_CTES},
nodes AS MATERIALIZED (
    SELECT song, sum(steps_in)::BIGINT AS steps_in, sum(steps_out)::BIGINT AS steps_out,
        count(*) OVER () AS n
    FROM (
        SELECT song, 0 AS steps_in, transitions AS steps_out FROM steps
        UNION ALL SELECT next_song, transitions, 0 FROM steps)
    GROUP BY song),
scores AS (
    SELECT 0 AS iteration, song, 1 / n AS score, steps_in, steps_out, n FROM nodes
    UNION ALL
    SELECT iteration + 1, song,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(steps_out = 0, score, 0)) OVER () / n),
        steps_in, steps_out, n
    FROM scores LEFT JOIN (
        SELECT next_song AS song, sum(score * next_share) AS inflow
        FROM scores JOIN steps USING (song) GROUP BY next_song) USING (song)
    WHERE iteration < 20)
SELECT song, score, steps_in, steps_out FROM scores WHERE iteration = 20"""

"""DuckDB SQL reference queries for `audience`."""

from tunemill.sources.parsing_sql import DATED_PLAYS_CTE, mean

TOP_SONGS_PER_DAY = f"""
WITH {DATED_PLAYS_CTE},
counts AS (
    SELECT play_day, song, count(DISTINCT listener) AS listeners, count(*) AS plays
    FROM dated_plays WHERE song IS NOT NULL GROUP BY ALL)
SELECT play_day, row_number() OVER (
        PARTITION BY play_day ORDER BY listeners DESC, plays DESC, song)::INTEGER AS place,
    song, listeners, plays, plays / sum(plays) OVER (PARTITION BY play_day) AS play_share
FROM counts QUALIFY place <= 50"""

LISTENER_MONTH_RECAP = f"""
WITH {DATED_PLAYS_CTE},
months AS (
    SELECT listener, month_start, count(*) AS plays, {mean("danceability")}
    FROM dated_plays GROUP BY ALL),
song_months AS (
    SELECT listener, month_start, song, count(*) AS plays,
        row_number() OVER (PARTITION BY listener, song ORDER BY month_start) AS nth_month
    FROM dated_plays WHERE song IS NOT NULL GROUP BY listener, month_start, song),
tastes AS (
    SELECT listener, month_start, first(song ORDER BY plays DESC, song) AS top_song,
        count(*) FILTER (nth_month = 1) AS new_songs
    FROM song_months GROUP BY ALL),
days AS (
    SELECT listener, month_start, day(play_day) - row_number() OVER (
        PARTITION BY listener, month_start ORDER BY play_day) AS streak
    FROM (SELECT DISTINCT listener, month_start, play_day FROM dated_plays)),
streaks AS (
    SELECT listener, month_start, max(streak_days)::INTEGER AS longest_streak
    FROM (SELECT *, count(*) AS streak_days FROM days GROUP BY ALL) GROUP BY ALL)
SELECT listener, month_start, plays, top_song, coalesce(new_songs, 0) AS new_songs,
    longest_streak, avg_danceability,
    (rank() OVER (PARTITION BY month_start ORDER BY plays) - 1)
        / count(*) OVER (PARTITION BY month_start) AS busier_than
FROM months JOIN streaks USING (listener, month_start)
LEFT JOIN tastes USING (listener, month_start)"""

ACTIVE_LISTENERS_ROLLING = f"""
WITH {DATED_PLAYS_CTE},
visits AS (
    SELECT DISTINCT listener, play_day AS visit, min(play_day) OVER (PARTITION BY listener) AS debut
    FROM dated_plays)
SELECT play_day,
    count(DISTINCT listener) FILTER (visit = play_day) AS listeners_1d,
    count(DISTINCT listener) FILTER (visit > play_day - 7) AS listeners_7d,
    count(DISTINCT listener) AS listeners_28d,
    count(DISTINCT listener) FILTER (debut = play_day) AS new_listeners
FROM (SELECT DISTINCT play_day FROM dated_plays)
JOIN visits ON visit BETWEEN play_day - 27 AND play_day GROUP BY play_day"""

LISTENER_RETENTION = f"""
WITH {DATED_PLAYS_CTE},
members AS (
    SELECT listener, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT listener, min(week_start) AS cohort_week FROM dated_plays GROUP BY listener))
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_after, cohort_size,
    count(DISTINCT listener) AS active_listeners, active_listeners / cohort_size AS retention
FROM dated_plays JOIN members USING (listener) GROUP BY 1, 2, 3"""

"""DuckDB SQL reference queries for the exact (non-approximate) analyses in `affinity`."""

SONGS_PLAYED_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song) AS baskets
    FROM (SELECT DISTINCT listener, play_date, play_hour, song FROM listening_history)),
pairs AS (
    SELECT a.song, b.song AS other_song, count(*) AS together,
        count(*) / sqrt(a.baskets * b.baskets) AS similarity
    FROM members a JOIN members b USING (listener, play_date, play_hour)
    WHERE a.song <> b.song GROUP BY a.song, b.song, a.baskets, b.baskets HAVING count(*) >= 3)
SELECT song, row_number() OVER (
        PARTITION BY song ORDER BY round(similarity, 9) DESC, other_song)::INTEGER AS place,
    other_song, together, similarity
FROM pairs QUALIFY place <= 10"""

FREQUENT_SONG_SETS = """
WITH RECURSIVE members AS (
    SELECT * FROM (
        SELECT DISTINCT listener, play_date, song FROM listening_history WHERE song IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY song) >= 10),
held AS (
    SELECT listener, play_date, [song] AS song_set FROM members
    UNION ALL
    SELECT listener, play_date, list_append(song_set, song) AS grown
    FROM held JOIN members USING (listener, play_date)
    WHERE song > song_set[-1] AND len(song_set) < 5
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10)
SELECT song_set, len(song_set)::INTEGER AS set_size, count(*) AS baskets
FROM held WHERE len(song_set) >= 3 GROUP BY song_set"""

"""DuckDB SQL reference queries for `artists`."""

from tunemill.sources.parsing_sql import ARTISTS_SQL, DATED_PLAYS_CTE

LINKS = f"""credits AS (SELECT song_id, unnest({ARTISTS_SQL}) AS artist FROM songs),
links AS (
    SELECT DISTINCT a.artist, b.artist AS partner
    FROM credits a JOIN credits b USING (song_id) WHERE a.artist <> b.artist)"""

ARTIST_MONTH_TOTALS = f"""
WITH {DATED_PLAYS_CTE},
credits AS (SELECT *, unnest({ARTISTS_SQL}) AS artist, len({ARTISTS_SQL}) AS shares FROM dated_plays)
SELECT artist, month_start, count(*) AS plays, count(DISTINCT listener) AS listeners,
    count(DISTINCT song) AS distinct_songs, sum(1 / shares) AS credited_plays,
    sum(if(duration_ms > 0, duration_ms, 0) / 60000 / shares) AS credited_minutes
FROM credits GROUP BY ALL"""

ARTIST_COLLAB_GROUPS = f"""
WITH RECURSIVE {LINKS},
reach AS (
    SELECT DISTINCT artist AS origin, artist FROM credits
    WHERE artist NOT IN (SELECT artist FROM links WHERE partner < artist)
    UNION
    SELECT origin, partner FROM reach JOIN links USING (artist)),
named AS (SELECT artist, min(origin) AS group_name FROM reach GROUP BY artist)
SELECT artist, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
    (SELECT count(*) FROM links WHERE links.artist = named.artist) AS partners
FROM named"""

ARTIST_COLLAB_DISTANCE = f"""
WITH RECURSIVE {LINKS},
reached(artist, hops, reached_from) USING KEY (artist) AS (
    (SELECT artist, 0, NULL::VARCHAR FROM credits
        GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1)
    UNION ALL
    (SELECT partner, min(hops) + 1, min(artist) FROM reached JOIN links USING (artist)
        WHERE partner NOT IN (SELECT artist FROM recurring.reached) GROUP BY partner))
SELECT artist, hops, reached_from
FROM (SELECT DISTINCT artist FROM credits) LEFT JOIN reached USING (artist)"""

"""DuckDB SQL equivalents of the `catalog` queries."""

from string import ascii_lowercase, ascii_uppercase

from tunemill.schemas import HISTORY_SCHEMA
from tunemill.sources.parsing_sql import (
    PLAYS_CTE,
    SONG_FIELDS_CTE,
    parse_decimal_sql,
    parse_integer_sql,
)

ENRICH_PLAYS_BATCH = f"""
WITH {PLAYS_CTE}
SELECT partition_id, msg_offset, song_id, {", ".join(HISTORY_SCHEMA)}
FROM distinct_plays JOIN songs ON song = song_name"""

SONG_MATCH_AUDIT = f"""
WITH {PLAYS_CTE},
played AS (
    SELECT song, count(*) AS plays, count(DISTINCT listener) AS listeners
    FROM distinct_plays GROUP BY song),
matched AS (
    SELECT *, (SELECT count(*) FROM songs WHERE song_name = song) AS catalog_rows,
        (SELECT count(*) FROM songs
            WHERE translate(trim(song_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
                = translate(trim(song, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
        ) AS near_rows
    FROM played)
SELECT song, if(catalog_rows = 0, 'unmatched', 'ambiguous') AS problem,
    plays, listeners, catalog_rows, near_rows
FROM matched WHERE catalog_rows <> 1"""

SONG_FILE_INFER_TYPES = f"""
WITH {SONG_FIELDS_CTE},
cells AS (
    SELECT file_id, line_no, generate_subscripts(f, 1)::INTEGER AS column_no, unnest(f) AS cell
    FROM song_fields),
counts AS (
    SELECT file_id, column_no, min(cell) FILTER (line_no = 1) AS column_name,
        count(*) FILTER (line_no <> 1 AND cell <> '') AS filled_values,
        count(*) FILTER (line_no <> 1 AND cell = '') AS empty_values,
        count({parse_integer_sql("cell")}) FILTER (line_no <> 1) AS ints,
        count({parse_integer_sql("cell", "BIGINT")}) FILTER (line_no <> 1) AS bigints,
        count({parse_decimal_sql("cell")}) FILTER (line_no <> 1) AS doubles
    FROM cells GROUP BY file_id, column_no)
SELECT file_id, column_no, column_name,
    CASE filled_values WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
        WHEN doubles THEN 'double' ELSE 'string' END AS inferred_type,
    filled_values, empty_values
FROM counts WHERE column_name IS NOT NULL"""

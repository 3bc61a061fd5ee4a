"""DuckDB SQL equivalents of the `song_files` queries."""

from tunemill.schemas import SONG_SCHEMA
from tunemill.sources.parsing_sql import (
    SONG_FIELDS_CTE,
    parse_decimal_sql,
    parse_integer_sql,
)


def try_cast_sql(field: str, data_type: str) -> str:
    """Return SQL that casts `field` to `data_type`, yielding null if it is empty or invalid."""
    if data_type == "string":
        return f"nullif({field}, '')"
    return (
        parse_integer_sql(field)
        if data_type == "int"
        else parse_decimal_sql(field, "FLOAT")
    )


SONG_COLUMNS = ", ".join(SONG_SCHEMA)
FIELD_EXPRS = {
    name: f"f[{position}]" for position, name in enumerate(SONG_SCHEMA, start=1)
}
CAST_EXPRS = [
    f"{try_cast_sql(field, SONG_SCHEMA[name])} AS {name}"
    for name, field in FIELD_EXPRS.items()
]
VALID_FIELD_CONDITIONS = [
    f"({name} IS NOT NULL OR {field} = '')" for name, field in FIELD_EXPRS.items()
]
VALID_LINES_CTE = f"""{SONG_FIELDS_CTE},
good_lines AS (
    SELECT file_id, line_no, delivered_at, {", ".join(CAST_EXPRS)}
    FROM song_fields WHERE line_no <> 1 AND {" AND ".join(VALID_FIELD_CONDITIONS)})"""

SONG_FILE_LOAD = (
    f"WITH {VALID_LINES_CTE} SELECT file_id, line_no, {SONG_COLUMNS} FROM good_lines"
)

SONG_CATALOG_MERGE = f"""
WITH {VALID_LINES_CTE}
SELECT {SONG_COLUMNS},
    CASE WHEN count(song_id) OVER versions = 0 THEN 'inserted'
        WHEN count(file_id) OVER versions = 0 THEN 'kept' ELSE 'replaced' END AS outcome
FROM (SELECT * FROM songs UNION ALL BY NAME SELECT * FROM good_lines)
WHERE song_name IS NOT NULL
WINDOW versions AS (PARTITION BY song_name, artists, album_name)
QUALIFY row_number() OVER (versions
    ORDER BY delivered_at DESC NULLS LAST, file_id DESC, line_no DESC, song_id DESC) = 1"""

"""DuckDB SQL equivalent of the `catalog_sources` query."""

from tunemill.jobs.song_files_sql import try_cast_sql
from tunemill.schemas import SONG_SCHEMA
from tunemill.sources.chart_lines import CHART_FIELDS
from tunemill.sources.parsing_sql import ENTRIES_CTE
from tunemill.sources.song_files import COLUMN_TO_HEADER


def _last_valid_value_sql(column: str) -> str:
    value_sql = try_cast_sql(
        f"f[{CHART_FIELDS.index(COLUMN_TO_HEADER.get(column, column)) + 1}]",
        SONG_SCHEMA[column],
    )
    order_by = "snapshot_date, delivered_at, file_id, line_no"
    return f"last({value_sql} ORDER BY {order_by}) FILTER ({value_sql} IS NOT NULL) AS {column}"


CATALOG_FROM_CHARTS = f"""
WITH {ENTRIES_CTE},
tracks AS (
    SELECT track_id, {", ".join(map(_last_valid_value_sql, SONG_SCHEMA))}
    FROM entries JOIN entry_fields USING (file_id, line_no, delivered_at) GROUP BY track_id)
SELECT *, EXISTS (FROM songs WHERE songs.song_name = tracks.song_name) AS in_catalog FROM tracks"""

"""DuckDB SQL equivalent of the `chart_report` validation query."""

from tunemill.sources.parsing_sql import REPORT_ROWS_CTE

CHART_LINE_VALIDATION = f"""
WITH {REPORT_ROWS_CTE}
SELECT file_id, line_no, l.verdict, r.song, r.country, r.chart_year, r.chart_month,
    r.danceability::DOUBLE AS danceability
FROM report_lines l LEFT JOIN report_rows r USING (file_id, line_no)"""

"""DuckDB SQL equivalent of the `word_index` query."""

from tunemill.sources.parsing_sql import TERMS_CTE

WORD_INDEX = f"""
WITH {TERMS_CTE}
SELECT term, book_id, count(*) AS occurrences, list_sort(list(DISTINCT byte_offset)) AS line_offsets
FROM terms GROUP BY term, book_id"""

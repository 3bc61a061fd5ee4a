"""DuckDB SQL equivalents of the queries in `terms`."""

from tunemill.sources.parsing_sql import TERMS_CTE

BOOK_KEYWORDS = f"""
WITH {TERMS_CTE},
scores AS (
    SELECT book_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS books,
        occurrences * ln((SELECT count(DISTINCT book_id) FROM terms) / books) AS score
    FROM terms GROUP BY book_id, term)
SELECT book_id,
    row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, term)::INTEGER AS place,
    term, occurrences, books, score
FROM scores WHERE score > 0 QUALIFY place <= 10"""

WORD_PAIR_COUNTS = f"""
WITH {TERMS_CTE},
neighbours AS (
    SELECT book_id, term AS first_term,
        lead(term) OVER (PARTITION BY book_id ORDER BY byte_offset, place) AS second_term
    FROM terms),
pairs AS (
    SELECT first_term, second_term, count(*) AS occurrences, count(DISTINCT book_id) AS books
    FROM neighbours WHERE second_term IS NOT NULL GROUP BY ALL)
SELECT *, occurrences * sum(occurrences) OVER () / (
    sum(occurrences) OVER (PARTITION BY first_term)
    * sum(occurrences) OVER (PARTITION BY second_term)) AS lift
FROM pairs QUALIFY occurrences >= 5"""

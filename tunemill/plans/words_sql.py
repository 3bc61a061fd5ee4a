"""DuckDB SQL equivalents of the exact (non-approximate) queries in `words`."""

from tunemill.sources.parsing_sql import WORDS_CTE, split_words_sql

WORD_COUNT = (
    f"WITH {WORDS_CTE} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

WORD_COUNT_HEAD = f"""
SELECT row_number() OVER (ORDER BY word)::INTEGER AS place, word, occurrences
FROM ({WORD_COUNT}) QUALIFY place <= 100"""

DOCUMENT_WORD_COUNT = rf"""
WITH lines AS (
    SELECT lang, unnest(string_split(
        regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))) AS line
    FROM documents WHERE text <> '')
SELECT lang, word, count(*) AS occurrences
FROM (SELECT lang, unnest({split_words_sql("line")}) AS word FROM lines) GROUP BY ALL"""

WORD_RANK_COVERAGE = f"""
SELECT word, occurrences, row_number() OVER ranking AS place,
    sum(occurrences) OVER ranking / sum(occurrences) OVER () AS coverage
FROM ({WORD_COUNT}) WHERE word <> ''
WINDOW ranking AS (ORDER BY occurrences DESC, word)"""

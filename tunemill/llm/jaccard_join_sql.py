"""DuckDB SQL equivalent of the `jaccard_join` query, using an inverted index on raw shingles."""

from string import ascii_lowercase, ascii_uppercase

DOCUMENT_SIMILARITY = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
degrees AS (
    SELECT doc_id, n_shingles, count(*) FILTER (partner != doc_id) AS n_links
    FROM sizes LEFT JOIN links USING (doc_id) GROUP BY ALL),
reach AS (
    SELECT doc_id AS origin, doc_id FROM sizes
    UNION
    SELECT origin, partner FROM reach JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id, n_links
FROM degrees JOIN reach USING (doc_id) GROUP BY ALL"""

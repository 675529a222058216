"""Reference implementations of the corpus queries in DuckDB SQL, used by the tests to verify results."""

from string import ascii_lowercase, ascii_uppercase

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, arg_min(coalesce(text, ''), md5(coalesce(text, ''))) AS text
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT own.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles own JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes own ON own.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_shared >= 90 * (own.n_shingles + other.n_shingles - n_shared)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT b, origin FROM reached JOIN links ON a = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

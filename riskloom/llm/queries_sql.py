"""DuckDB reference queries for corpus reports with exact results. They compare all pairs, so use small tables."""

import string

_WORDS = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), "
    r"'[^\x20\x09-\x0D]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id::BIGINT AS doc_id, {_WORDS} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        if(len(words) < 2, words, list_distinct([p[1] || ' ' || p[2] FOR p IN list_zip(words, words[2:])])) AS shingles
    FROM split),
members AS (SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (FROM links UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id),
roots AS (SELECT doc_id, min(other) AS root FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN roots USING (doc_id)"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id::BIGINT AS vec_id, min([floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY ALL),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

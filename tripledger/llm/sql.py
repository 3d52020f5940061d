"""Reference implementation of the near-duplicate query in DuckDB SQL, not designed to scale."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""

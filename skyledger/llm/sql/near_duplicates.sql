WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT doc_id FROM documents) LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
overlapping AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM overlapping JOIN sizes AS one ON one.doc_id = one_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles

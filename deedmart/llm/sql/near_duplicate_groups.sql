-- Compares all documents that share a shingle, so it suits small tables only.
WITH RECURSIVE worded AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[n], words[n + 1]) FOR n IN range(1, greatest(len(words), 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
sized AS (
    FROM shingles JOIN sizes USING (doc_id)
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles

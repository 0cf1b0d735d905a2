WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(root) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    doc_id = min(root) AS kept
FROM reached
GROUP BY doc_id

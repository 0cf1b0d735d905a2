WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts(is_item, id, text)
), phrases AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM split WHERE is_item)
    WHERE len(words) > 0
), runs AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)])
            AS phrase
    FROM split, (SELECT DISTINCT width FROM phrases)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM runs JOIN phrases USING (phrase, width)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item

WITH RECURSIVE first_pages AS (
    SELECT request_id, page_offset, len(records) AS size FROM {{usable_responses}} WHERE is_first
), walk(request_id, page_limit, next_offset, pages, records, complete) AS (
    SELECT request_id, page_limit, 0::BIGINT, 0::BIGINT, 0::BIGINT, false FROM eod_requests
    UNION ALL
    SELECT walk.request_id, page_limit, next_offset + page_limit, pages + 1, records + size,
        size < page_limit OR page_limit < 1
    FROM walk
    JOIN first_pages ON first_pages.request_id = walk.request_id AND page_offset = next_offset
    WHERE NOT complete
)
SELECT request_id, pages, records, complete,
    CASE WHEN NOT complete THEN next_offset END AS resume_offset
FROM walk
QUALIFY pages = max(pages) OVER (PARTITION BY request_id)

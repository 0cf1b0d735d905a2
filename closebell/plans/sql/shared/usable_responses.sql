-- Each usable response once, and whether it is the first one for its page.
SELECT *, response_id = min(response_id) OVER (PARTITION BY request_id, page_offset) AS is_first
FROM {{opened_responses}}
WHERE records IS NOT NULL

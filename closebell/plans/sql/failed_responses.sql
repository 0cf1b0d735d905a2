SELECT response_id, request_id, page_offset, status,
    CASE WHEN status IS NULL THEN 'no_answer'
         WHEN status <> 200 THEN 'bad_status'
         WHEN document IS NULL THEN 'bad_body'
         ELSE 'no_data' END AS reason,
    document ->> '$.error.code' AS error_code,
    bool_or(records IS NOT NULL) OVER (PARTITION BY request_id, page_offset) AS recovered
FROM {{opened_responses}}
QUALIFY records IS NULL

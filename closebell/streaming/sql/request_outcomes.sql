SELECT requests.request_id, count(DISTINCT response_id) AS attempts,
    min(fetched_at) FILTER (status = 200) AS first_ok_at,
    CASE WHEN first_ok_at IS NOT NULL THEN 'answered'
         WHEN attempts > 0 THEN 'failed'
         ELSE 'silent' END AS outcome
FROM eod_requests AS requests
LEFT JOIN eod_responses AS responses ON responses.request_id = requests.request_id
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
GROUP BY 1

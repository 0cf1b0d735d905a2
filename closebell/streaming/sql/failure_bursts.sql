WITH failed AS (
    SELECT DISTINCT response_id, request_id, fetched_at, status
    FROM eod_responses
    WHERE status IS DISTINCT FROM 200
), marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY status ORDER BY fetched_at)
        + INTERVAL 10 MINUTE AS starts
    FROM failed
)
SELECT status, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS failures, count(DISTINCT request_id) AS requests
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY status ORDER BY fetched_at) AS burst_no
    FROM marked
)
GROUP BY status, burst_no

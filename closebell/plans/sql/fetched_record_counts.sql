SELECT fetched_at::DATE AS fetch_date, count(*) AS calls,
    count(*) FILTER (status = 200) AS ok_calls,
    count(*) FILTER (status = 200 AND size = 0) AS empty_calls,
    sum(size)::BIGINT AS records, max(size) AS largest_page
FROM (SELECT fetched_at, status, coalesce(len(records), 0) AS size FROM {{opened_responses}})
GROUP BY ALL

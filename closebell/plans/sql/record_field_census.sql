WITH objects AS (SELECT fetched_at, record FROM {{response_records}})
SELECT field,
    CASE WHEN found IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(found)
         WHEN found = 'VARCHAR' THEN 'string'
         ELSE 'number' END AS json_type,
    count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT fetched_at, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS found
    FROM objects
)
GROUP BY 1, 2

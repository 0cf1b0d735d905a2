SELECT response_id, responses.request_id, count(instant) AS bars,
    count(record) - count(instant) AS quarantined,
    min(instant) AS first_date, max(instant) AS last_date
FROM {{usable_responses}} AS responses
LEFT JOIN {{response_records}} USING (response_id)
GROUP BY ALL

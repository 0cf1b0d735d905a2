SELECT request_id, count(record) AS records,
    count(record) FILTER (NOT coalesce(list_contains(symbols, symbol), false)) AS unrequested,
    count(record) - count(instant) AS undated,
    count(*) FILTER (written_day < date_from OR written_day > date_to) AS out_of_range,
    len(list_distinct(list_concat(any_value(symbols), list(symbol)))) - count(DISTINCT symbol)
        AS unserved_symbols
FROM eod_requests
LEFT JOIN (SELECT * FROM {{response_records}} WHERE is_first) USING (request_id)
GROUP BY request_id

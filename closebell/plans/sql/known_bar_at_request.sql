SELECT request_id, asked.symbol, record_id, date, close,
    coalesce(date::DATE >= date_to, false) AS up_to_date
FROM (
    SELECT DISTINCT request_id, requested_at, date_to, unnest(symbols) AS symbol FROM eod_requests
) AS asked
LEFT JOIN {{delivered_bars}} AS held ON held.symbol = asked.symbol AND received_at <= requested_at
WHERE asked.symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY request_id, asked.symbol ORDER BY date DESC, received_at DESC, record_id DESC
) = 1

SELECT date_trunc('hour', received_at) AS window_start, exchange, count(*) AS records,
    count(*) - count(instant) AS undated,
    count(*) FILTER (
        symbol IS NULL OR volume IS NULL
        OR open IS NULL OR isnan(open) OR close IS NULL OR isnan(close)
    ) AS incomplete,
    count(*) FILTER (top <= bottom OR (top IS NULL) <> (bottom IS NULL)) AS price_order,
    count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM tickers)) AS unknown_symbol
FROM (
    SELECT DISTINCT *, IF(isnan(high), NULL, high) AS top, IF(isnan(low), NULL, low) AS bottom
    FROM {{dated_records}}
)
GROUP BY 1, 2

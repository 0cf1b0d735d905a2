SELECT symbol, max(received_at) AS last_received_at, max(instant) AS newest_date,
    coalesce(
        max(received_at) < (SELECT max(received_at) FROM eod_records) - INTERVAL 120 HOUR, true
    ) AS stale
FROM tickers LEFT JOIN {{dated_records}} USING (symbol)
WHERE delisted_on IS NULL
GROUP BY symbol

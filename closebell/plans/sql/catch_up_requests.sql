WITH ranges AS (
    SELECT symbol,
        coalesce(
            (SELECT max(date)::DATE + 1 FROM eod_bars WHERE eod_bars.symbol = tickers.symbol),
            listed_on, DATE '2020-01-01'
        ) AS date_from,
        least(delisted_on, DATE '2025-11-02') AS date_to
    FROM tickers
)
SELECT date_from, date_to, (place - 1) // 100 AS group_no,
    string_agg(symbol, ',' ORDER BY symbol) AS symbols, count(*)::INT AS symbol_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY date_from, date_to ORDER BY symbol) AS place
    FROM ranges
    WHERE date_from <= date_to
)
GROUP BY ALL

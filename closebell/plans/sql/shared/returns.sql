SELECT *, lag(trade_date) OVER days AS previous_day,
    adj_close / lag(adj_close) OVER days - 1 AS simple_return
FROM (
    SELECT symbol, date::DATE AS trade_date, max(adj_close) AS adj_close
    FROM eod_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND isfinite(adj_close) AND adj_close > 0
    GROUP BY ALL
)
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)

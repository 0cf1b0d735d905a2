-- The volumes that are checked against learned bounds.
SELECT symbol, date::DATE AS trade_date, max(volume) AS volume FROM eod_bars
WHERE date IS NOT NULL AND symbol IS NOT NULL AND isfinite(volume) AND volume > 0
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > 20
    AND trade_date >= '2025-02-01'

SELECT symbol, date::DATE AS trade_date, max(close) AS close
FROM eod_bars
WHERE date IS NOT NULL AND symbol IS NOT NULL AND isfinite(close) AND close > 0
GROUP BY ALL

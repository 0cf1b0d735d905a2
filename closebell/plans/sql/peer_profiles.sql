-- The measures by which tickers are grouped.
SELECT symbol, median((high - low) / close) AS typical_range,
    median(ln(1 + volume)) AS typical_log_volume
FROM (SELECT DISTINCT * FROM eod_bars) SEMI JOIN tickers USING (symbol)
WHERE isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    AND close > 0 AND high >= low AND volume >= 0
GROUP BY symbol HAVING count(*) >= 20

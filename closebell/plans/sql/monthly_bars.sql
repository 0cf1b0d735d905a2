SELECT symbol, date_trunc('month', date)::DATE AS month_start,
    first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY date) AS close, sum(volume) AS volume, count(*) AS day_count
FROM (
    SELECT * FROM eod_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND isfinite(open) AND isfinite(high)
        AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date::DATE
        ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
    ) = 1
)
GROUP BY 1, 2

SELECT exchange, date_trunc('month', written_day)::DATE AS month_start, count(*) AS bars,
    count(*) FILTER (hours > 48) AS late_bars, quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.95) AS p95_hours, max(hours) AS max_hours
FROM (
    SELECT symbol, written_day,
        (epoch_us(min(received_at)) - epoch_us(written_day)) / 3.6e9 AS hours
    FROM {{delivered_bars}}
    GROUP BY symbol, written_day
)
LEFT JOIN tickers USING (symbol)
GROUP BY ALL

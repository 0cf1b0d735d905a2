SELECT *,
    CASE WHEN close > 2 * previous_close AND close > 2 * next_close THEN 'up'
         WHEN close < previous_close / 2 AND close < next_close / 2 THEN 'down' END AS direction
FROM (
    SELECT *, lag(close) OVER days AS previous_close, lead(close) OVER days AS next_close
    FROM {{daily_closes}}
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
WHERE direction IS NOT NULL

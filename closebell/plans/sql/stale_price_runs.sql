SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day,
    count(*) AS run_length, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
        - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date) AS run_no
    FROM {{daily_closes}}
)
GROUP BY symbol, close, run_no
HAVING count(*) >= 5

WITH held AS (
    SELECT DISTINCT symbol, date::DATE AS trade_date, true AS has_bar FROM eod_bars
), spans AS (
    SELECT symbol, min(trade_date) AS first_held, max(trade_date) AS last_held
    FROM held
    GROUP BY ALL
), days AS (
    SELECT *, count(has_bar) OVER (PARTITION BY symbol ORDER BY trade_date) AS run_no
    FROM {{trading_days}} JOIN spans USING (symbol) LEFT JOIN held USING (symbol, trade_date)
    WHERE trade_date BETWEEN first_held AND last_held
)
SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day, count(*) AS missing_days
FROM days
WHERE has_bar IS NULL
GROUP BY symbol, run_no

WITH series AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS last_day FROM {{daily_closes}}
)
SELECT days.symbol, days.trade_date, close, series.trade_date AS source_day,
    series.trade_date < days.trade_date AS filled
FROM {{trading_days}} AS days
ASOF JOIN series ON series.symbol = days.symbol AND series.trade_date <= days.trade_date
WHERE days.trade_date <= last_day

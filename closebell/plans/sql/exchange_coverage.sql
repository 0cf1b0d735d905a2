SELECT exchange, trade_date, count(*) AS listed, count(has_bar) AS present,
    present / listed AS coverage
FROM {{trading_days}}
LEFT JOIN (SELECT DISTINCT symbol, date::DATE AS trade_date, true AS has_bar FROM eod_bars)
    USING (symbol, trade_date)
WHERE exchange IS NOT NULL
    AND trade_date BETWEEN coalesce(listed_on, trade_date) AND coalesce(delisted_on, trade_date)
GROUP BY exchange, trade_date

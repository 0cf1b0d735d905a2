SELECT symbol, date::DATE AS trade_date,
    CASE WHEN date::DATE < listed_on THEN 'before_listing'
         WHEN date::DATE > delisted_on THEN 'after_delisting'
         WHEN isodow(date) > 5 THEN 'weekend'
         WHEN holiday IS NOT NULL THEN 'holiday' END AS reason,
    count(*) AS row_count
FROM eod_bars
JOIN tickers USING (symbol)
LEFT JOIN market_holidays AS closed ON closed.exchange = tickers.exchange AND holiday = date::DATE
WHERE reason IS NOT NULL
GROUP BY ALL

-- Each ticker's trading days within the span of the stored bars.
SELECT tickers.*, trade_date
FROM tickers, (
    SELECT unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE
        AS trade_date
    FROM eod_bars
)
WHERE isodow(trade_date) <= 5 AND NOT EXISTS (
    SELECT 1 FROM market_holidays AS closed
    WHERE closed.exchange = tickers.exchange AND holiday = trade_date
)

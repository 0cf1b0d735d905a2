SELECT symbol, count(*) AS row_count, count(DISTINCT date::DATE) AS day_count,
    min(date) AS first_date, max(date) AS last_date
FROM eod_bars
GROUP BY symbol

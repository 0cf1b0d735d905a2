-- The counts that the monthly sketches estimate.
SELECT month_start, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    count(DISTINCT (date, symbol)) FILTER (date IS NOT NULL AND symbol IS NOT NULL) AS bar_keys
FROM (SELECT *, date_trunc('month', received_at)::DATE AS month_start FROM eod_records)
GROUP BY ROLLUP (month_start)

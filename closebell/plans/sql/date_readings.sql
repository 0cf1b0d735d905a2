SELECT date_text, count(*) AS row_count,
    CASE WHEN coalesce(date_text, '') = '' THEN 'missing'
         WHEN instant IS NULL THEN 'malformed'
         ELSE 'ok' END AS status,
    instant, written_day AS trade_date, (instant::DATE - written_day)::INT AS day_shift
FROM {{dated_records}}
GROUP BY ALL

SELECT ordinal,
    row_number() OVER (
        PARTITION BY ordinal
        ORDER BY date NULLS LAST, symbol NULLS LAST, high NULLS LAST, low NULLS LAST
    )::INT AS example_no,
    CASE ordinal WHEN 2 THEN 'date' WHEN 3 THEN 'symbol' WHEN 4 THEN 'open' WHEN 5 THEN 'close'
                 WHEN 6 THEN 'volume' WHEN 18 THEN 'symbol' ELSE 'N/A' END AS column_name,
    count(*) OVER (PARTITION BY ordinal) AS unexpected_count,
    date, symbol, high, low
FROM (SELECT unnest(broken) AS ordinal, * FROM {{judged_bars}})
QUALIFY example_no <= 20

SELECT first_day AS date_from, last_day AS date_to, (place - 1) // 100 AS group_no,
    string_agg(symbol, ',' ORDER BY symbol) AS symbols, count(*)::INT AS symbol_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY first_day, last_day ORDER BY symbol) AS place
    FROM {{history_holes}}
)
GROUP BY ALL

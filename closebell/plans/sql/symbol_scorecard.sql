SELECT symbol, count(*) AS row_count,
    count(*) FILTER (list_has_any(broken, [2, 3, 4, 5, 6])) AS incomplete_rows,
    count(*) FILTER (list_contains(broken, 15)) AS price_order_rows,
    count(*) FILTER (list_contains(broken, 16)) AS duplicate_rows,
    count(*) FILTER (list_contains(broken, 18)) AS unknown_rows,
    bool_and(len(broken) = 0) AS published
FROM {{judged_bars}}
GROUP BY symbol

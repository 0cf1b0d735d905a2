SELECT group_no, make_date(year, 1, 1) AS date_from,
    least(make_date(year, 12, 31), DATE '2025-11-02') AS date_to,
    string_agg(symbol, ',' ORDER BY symbol) AS symbols, count(*)::INT AS symbol_count,
    1000 AS page_limit, 0 AS page_offset, 'ASC' AS sort_order
FROM (SELECT symbol, (row_number() OVER (ORDER BY symbol) - 1) // 100 AS group_no FROM tickers),
    range(2020, 2026) AS years(year)
GROUP BY group_no, year

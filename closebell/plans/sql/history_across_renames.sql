WITH RECURSIVE walk(symbol, reached, visited) AS (
    SELECT symbol, symbol, []::VARCHAR[] FROM tickers
    UNION ALL
    SELECT walk.symbol, renamed_to, list_append(visited, reached)
    FROM walk JOIN tickers ON tickers.symbol = reached
    WHERE renamed_to IS NOT NULL AND NOT list_contains(visited, reached)
), ends AS (
    SELECT symbol,
        CASE WHEN list_contains(visited, reached) THEN 'loop'
             WHEN reached IN (SELECT symbol FROM tickers) THEN 'resolved'
             ELSE 'dangling' END AS status,
        CASE WHEN NOT list_contains(visited, reached) THEN reached END AS current_symbol,
        CASE WHEN NOT list_contains(visited, reached) THEN len(visited)::INT END AS hops
    FROM walk
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY symbol)
), histories AS (
    SELECT current_symbol, count(DISTINCT date::DATE) AS history_days,
        min(date)::DATE AS history_start
    FROM ends LEFT JOIN eod_bars USING (symbol)
    GROUP BY current_symbol
)
SELECT * FROM ends LEFT JOIN histories USING (current_symbol)

SELECT date, symbol, count(*) AS copies, count(DISTINCT content) AS versions,
    versions > 1 AS conflicting, min(content[4]) AS min_close, max(content[4]) AS max_close
FROM (
    SELECT *, list_transform(
        [open, high, low, close, volume, adj_close], lambda number: IF(isnan(number), NULL, number)
    ) AS content
    FROM eod_bars
)
WHERE date IS NOT NULL OR symbol IS NOT NULL
GROUP BY date, symbol
HAVING count(*) > 1

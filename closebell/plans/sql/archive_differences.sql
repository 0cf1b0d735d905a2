WITH archive AS (
    SELECT * REPLACE (date::TIMESTAMPTZ AS date, volume::DOUBLE AS volume)
    FROM eod_archive
    WHERE date IS NOT NULL AND symbol IS NOT NULL
), spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM archive GROUP BY ALL
), sides AS (
    SELECT date, symbol, archived, list_transform(
        [open, high, low, close, volume, adj_close], lambda number: IF(isnan(number), NULL, number)
    ) AS content
    FROM (
        SELECT *, true AS archived FROM archive
        UNION ALL BY NAME SELECT *, false AS archived FROM eod_bars
    )
    JOIN spans USING (symbol)
    WHERE date BETWEEN first_date AND last_date
)
SELECT date, symbol,
    CASE WHEN bool_and(archived) THEN 'only_archive'
         WHEN NOT bool_or(archived) THEN 'only_bars'
         ELSE 'differs' END AS status,
    count(*) FILTER (archived) AS archive_rows, count(*) FILTER (NOT archived) AS bars_rows
FROM sides
GROUP BY date, symbol
HAVING list_sort(list(DISTINCT content) FILTER (archived))
    IS DISTINCT FROM list_sort(list(DISTINCT content) FILTER (NOT archived))

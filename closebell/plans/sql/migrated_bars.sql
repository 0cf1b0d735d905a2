WITH archive AS (
    SELECT DISTINCT date::TIMESTAMPTZ AS date, symbol, open, high, low, close,
        volume::DOUBLE AS volume, adj_close
    FROM eod_archive
    WHERE date IS NOT NULL AND symbol IS NOT NULL
)
SELECT *, 'bars' AS origin FROM eod_bars
UNION ALL SELECT *, 'archive' FROM archive ANTI JOIN eod_bars USING (date, symbol)

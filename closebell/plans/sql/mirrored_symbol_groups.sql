WITH RECURSIVE traded AS (
    SELECT DISTINCT date, symbol, open, high, low, close, volume
    FROM eod_bars
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND isfinite(volume) AND high > low AND volume > 0
), links AS (
    SELECT one.symbol, other.symbol AS partner, date
    FROM traded AS one JOIN traded AS other USING (date, open, high, low, close, volume)
    WHERE one.symbol <> other.symbol
), reach(symbol, reached) AS (
    SELECT symbol, symbol FROM links
    UNION
    SELECT reach.symbol, partner FROM reach JOIN links ON links.symbol = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
    (SELECT count(DISTINCT date) FROM links WHERE links.symbol = reach.symbol) AS shared_days
FROM reach
GROUP BY symbol

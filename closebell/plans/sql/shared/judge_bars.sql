-- Adds to the rows of "bars" the ordinals of the standard rules that they break or are exempt from.
WITH filled AS (
    SELECT *, IF(isnan(high), NULL, high) AS top, IF(isnan(low), NULL, low) AS bottom,
        count(*) OVER (PARTITION BY date, symbol) AS copies
    FROM bars
)
SELECT * EXCLUDE (top, bottom, copies),
    list_filter([
        CASE WHEN date IS NULL THEN 2 END,
        CASE WHEN symbol IS NULL THEN 3 END,
        CASE WHEN open IS NULL OR isnan(open) THEN 4 END,
        CASE WHEN close IS NULL OR isnan(close) THEN 5 END,
        CASE WHEN volume IS NULL OR isnan(volume) THEN 6 END,
        CASE WHEN top <= bottom OR (top IS NULL) <> (bottom IS NULL) THEN 15 END,
        CASE WHEN copies > 1 AND (date IS NOT NULL OR symbol IS NOT NULL) THEN 16 END,
        CASE WHEN symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM tickers) THEN 18 END
    ], lambda ordinal: ordinal IS NOT NULL) AS broken,
    list_filter([
        CASE WHEN top IS NULL AND bottom IS NULL THEN 15 END,
        CASE WHEN date IS NULL AND symbol IS NULL THEN 16 END,
        CASE WHEN symbol IS NULL THEN 18 END
    ], lambda ordinal: ordinal IS NOT NULL) AS exempt
FROM filled

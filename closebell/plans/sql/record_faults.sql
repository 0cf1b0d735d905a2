-- The faults of every record, whose rates a sample estimates.
SELECT DISTINCT record_id,
    date IS NULL OR symbol IS NULL OR volume IS NULL
        OR coalesce(isnan(open) OR isnan(close), true) AS incomplete,
    coalesce(isnan(high), true) AS no_high, coalesce(isnan(low), true) AS no_low,
    IF(no_high OR no_low, no_high <> no_low, high <= low) AS price_order,
    symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM tickers) AS unknown_symbol
FROM eod_records

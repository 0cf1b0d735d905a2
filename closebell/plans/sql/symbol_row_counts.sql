-- The counts that the frequent-items sketches estimate.
SELECT symbol, count(*) AS row_count FROM eod_records WHERE symbol IS NOT NULL GROUP BY symbol

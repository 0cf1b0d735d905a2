WITH layout AS (
    SELECT table_name, column_name,
        CASE column_name WHEN 'date' THEN 'timestamp' WHEN 'symbol' THEN 'string' ELSE 'double' END
            AS expected_type
    FROM (SELECT unnest(['eod_records', 'eod_bars', 'eod_archive']) AS table_name), (
        SELECT unnest(['date', 'symbol', 'open', 'high', 'low', 'close', 'volume', 'adj_close'])
            AS column_name
    )
)
SELECT table_name, column_name, expected_type, data_type AS found_type,
    CASE WHEN data_type IS NULL THEN 'missing'
         WHEN expected_type IS NULL THEN 'extra'
         WHEN data_type = expected_type THEN 'ok'
         ELSE 'wrong_type' END AS status
FROM layout FULL JOIN {{stored_columns}} USING (table_name, column_name)

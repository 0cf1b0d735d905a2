-- The columns of the three tables of bars, with their types as Spark spells them.
SELECT table_name, unnest(names) AS column_name,
    (generate_subscripts(names, 1) - 1)::INT AS column_no, unnest(types) AS data_type
FROM (
    SELECT table_name, list(column_name) AS names, list(CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END) AS types
    FROM (
        SELECT 'eod_records' AS table_name, * FROM (DESCRIBE eod_records)
        UNION ALL SELECT 'eod_bars', * FROM (DESCRIBE eod_bars)
        UNION ALL SELECT 'eod_archive', * FROM (DESCRIBE eod_archive)
    )
    GROUP BY table_name
)

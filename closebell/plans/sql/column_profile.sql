WITH filled AS (
    SELECT 'eod_records' AS table_name, * FROM (
        SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM eod_records
    ) UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL SELECT 'eod_bars', * FROM (
        SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM eod_bars
    ) UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL SELECT 'eod_archive', * FROM (
        SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM eod_archive
    ) UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT * FROM {{stored_columns}} JOIN filled USING (table_name, column_name)

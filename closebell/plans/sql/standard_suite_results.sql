WITH bars AS (SELECT * FROM eod_bars), results AS (
    SELECT *,
        100 * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent
    FROM {{run_bar_suite}}
)
SELECT ordinal,
    CASE WHEN ordinal = 1 THEN 'expect_table_columns_to_match_set'
         WHEN ordinal <= 6 THEN 'expect_column_values_to_not_be_null'
         WHEN ordinal <= 14 THEN 'expect_column_values_to_be_of_type'
         WHEN ordinal = 15 THEN 'expect_column_pair_values_a_to_be_greater_than_b'
         WHEN ordinal = 16 THEN 'expect_compound_columns_to_be_unique'
         WHEN ordinal = 17 THEN 'expect_table_row_count_to_be_between'
         ELSE 'expect_column_values_to_be_in_set' END AS expectation_type,
    [
        NULL, 'date', 'symbol', 'open', 'close', 'volume',
        'date', 'symbol', 'open', 'high', 'low', 'close', 'adj_close', 'volume',
        NULL, NULL, NULL, 'symbol'
    ][ordinal] AS column_name,
    success, element_count, missing_count, unexpected_count, unexpected_percent,
    CASE WHEN ordinal = 1 THEN 'found date, symbol, open, high, low, close, volume, adj_close'
         WHEN ordinal = 7 THEN 'found timestamp'
         WHEN ordinal = 8 THEN 'found string'
         WHEN ordinal BETWEEN 9 AND 14 THEN 'found double'
         WHEN ordinal = 17 THEN 'found ' || (SELECT count(*) FROM bars) || ' rows'
         ELSE unexpected_count || ' of ' || element_count - missing_count || ' judged rows break it'
    END AS details
FROM results

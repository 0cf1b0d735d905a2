WITH bars AS (SELECT * FROM eod_bars)
SELECT ordinal, element_count, unexpected_count, success
FROM {{run_bar_suite}}
WHERE element_count IS NOT NULL

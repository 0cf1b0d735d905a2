WITH bars AS (SELECT * FROM eod_archive)
SELECT ordinal, success, unexpected_count FROM {{run_bar_suite}}

WITH bars AS (SELECT * FROM {{first_page_bars}})
SELECT ordinal, success, unexpected_count FROM {{run_bar_suite}}

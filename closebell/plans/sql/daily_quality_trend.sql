WITH days AS (
    SELECT date::DATE AS trade_date, count(*) AS row_count,
        count(*) FILTER (len(broken) > 0) AS bad_rows
    FROM {{judged_bars}}
    GROUP BY ALL
)
SELECT *, bad_rows / row_count AS bad_share, (
    SELECT sum(bad_rows) / sum(row_count) FROM days AS earlier
    WHERE earlier.trade_date BETWEEN days.trade_date - 28 AND days.trade_date - 1
) AS prior_share
FROM days

WITH latest AS (
    SELECT * FROM {{delivered_bars}}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, written_day ORDER BY received_at DESC, record_id DESC
    ) = 1
), kept AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY written_day) AS previous_close
    FROM latest
    WHERE isfinite(close) AND close > 0
), factors AS (
    SELECT *,
        (1 - IF(dividend > 0 AND dividend < previous_close, dividend, 0) / previous_close)
        / IF(isfinite(split_factor) AND split_factor > 0, split_factor, 1) AS factor
    FROM kept
)
SELECT symbol, written_day AS trade_date, close, adj_close,
    close * coalesce(product(factor) OVER (
        PARTITION BY symbol ORDER BY written_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS expected_adj_close,
    adj_close IS NULL OR isnan(adj_close)
        OR abs(adj_close - expected_adj_close) > 0.01 * expected_adj_close AS mismatch
FROM factors

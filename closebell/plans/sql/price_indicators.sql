WITH changes AS (
    SELECT symbol, trade_date, adj_close, row_number() OVER days AS day_no,
        adj_close - lag(adj_close) OVER days AS change,
        ln(adj_close / lag(adj_close) OVER days) AS log_return
    FROM {{returns}}
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
), histories AS (
    SELECT *, list(adj_close) OVER so_far AS closes, (list(change) OVER so_far)[2:] AS moves,
        IF(day_no >= 20, avg(adj_close) OVER recent, NULL) AS mean_20,
        IF(day_no >= 21, stddev_samp(log_return) OVER recent, NULL) AS volatility_20
    FROM changes
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date),
        recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
), smoothed AS (
    SELECT *, list_reduce(closes, lambda held, x: held * 19 / 21 + x * 2 / 21) AS ema_20,
        CASE WHEN day_no > 14 THEN
            list_reduce([greatest(x, 0) FOR x IN moves], lambda held, x: (13 * held + x) / 14) END AS gain,
        CASE WHEN day_no > 14 THEN
            list_reduce([greatest(-x, 0) FOR x IN moves], lambda held, x: (13 * held + x) / 14) END AS loss
    FROM histories
)
SELECT symbol, trade_date, adj_close, mean_20, volatility_20, ema_20,
    100 * gain / nullif(gain + loss, 0) AS rsi_14, 1 - adj_close / list_max(closes) AS drawdown
FROM smoothed

-- The delivery of each bar that was received last.
SELECT date, symbol, open, high, low, close, volume, adj_close, record_id, received_at
FROM {{delivered_bars}}
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY received_at DESC, record_id DESC) = 1

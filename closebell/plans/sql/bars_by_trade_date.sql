SELECT written_day AS date, symbol, open, high, low, close, volume, adj_close
FROM {{response_records}}
WHERE is_first AND NOT malformed

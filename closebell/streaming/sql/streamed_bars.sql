SELECT response_id, record_no, instant AS date, symbol, open, high, low, close, volume, adj_close
FROM {{response_records}}
WHERE NOT malformed

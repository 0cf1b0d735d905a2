-- The bars of the first usable response for each page.
SELECT instant AS date, symbol, open, high, low, close, volume, adj_close
FROM {{response_records}}
WHERE is_first AND NOT malformed

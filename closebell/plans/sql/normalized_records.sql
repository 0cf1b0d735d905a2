SELECT instant AS date, symbol, open, high, low, close, volume::DOUBLE AS volume, adj_close
FROM {{dated_records}}

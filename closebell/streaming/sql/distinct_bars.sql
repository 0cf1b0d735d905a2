SELECT DISTINCT date, symbol, open, high, low, close, volume, adj_close FROM {{delivered_bars}}

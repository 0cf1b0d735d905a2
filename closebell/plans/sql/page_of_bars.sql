SELECT row_number() OVER (ORDER BY date, symbol, open, high, low, close, volume, adj_close) - 1
    AS row_index, *
FROM eod_bars
QUALIFY row_index BETWEEN 1000 AND 1999

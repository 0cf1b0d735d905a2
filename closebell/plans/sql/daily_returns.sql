SELECT symbol, trade_date, adj_close, previous_day, simple_return FROM {{returns}}

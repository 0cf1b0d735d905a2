SELECT *,
    coalesce(high < low AND NOT isnan(low), false) AS inverted,
    coalesce(open < low AND NOT isnan(low) OR open > high AND NOT isnan(open), false)
        AS open_outside,
    coalesce(close < low AND NOT isnan(low) OR close > high AND NOT isnan(close), false)
        AS close_outside,
    len(list_filter([open, high, low, close, adj_close], lambda price: price <= 0 OR isinf(price)))
        > 0 AS bad_price,
    coalesce(volume < 0 OR isinf(volume), false) AS bad_volume
FROM eod_bars
WHERE inverted OR open_outside OR close_outside OR bad_price OR bad_volume

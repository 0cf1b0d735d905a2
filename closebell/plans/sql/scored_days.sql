-- The days whose direction is scored, with what happened next.
SELECT symbol, trade_date, simple_return,
    lead(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) > adj_close AS actual_up
FROM {{returns}}
QUALIFY trade_date >= '2025-02-01' AND previous_day IS NOT NULL

-- All finite values, ascending, whose quantiles are estimated.
SELECT exchange, name, list(number ORDER BY number)
FROM (SELECT exchange, open, high, low, close, volume::DOUBLE AS volume, adj_close
      FROM eod_records)
UNPIVOT (number FOR name IN (open, high, low, close, volume, adj_close))
WHERE isfinite(number) GROUP BY ALL

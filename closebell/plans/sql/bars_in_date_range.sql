SELECT * FROM eod_bars WHERE date::DATE BETWEEN '2025-01-01' AND '2025-01-10'

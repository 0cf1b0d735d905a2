-- The stored bars with the standard rules that each breaks.
WITH bars AS (SELECT * FROM eod_bars)
SELECT * FROM {{judge_bars}}

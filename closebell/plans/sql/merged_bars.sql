WITH winners AS (SELECT * EXCLUDE (record_id, received_at) FROM {{latest_deliveries}})
SELECT *, 'kept' AS action FROM eod_bars ANTI JOIN winners USING (date, symbol)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN eod_bars USING (date, symbol)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN eod_bars USING (date, symbol)

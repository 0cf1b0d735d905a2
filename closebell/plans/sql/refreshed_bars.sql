WITH winners AS (
    SELECT * EXCLUDE (record_id, received_at) FROM {{latest_deliveries}}
    WHERE date::DATE BETWEEN '2025-01-01' AND '2025-01-10'
)
SELECT *, true AS fresh FROM winners
UNION ALL
SELECT *, false FROM eod_bars
WHERE (
    date::DATE BETWEEN '2025-01-01' AND '2025-01-10' AND symbol IN (SELECT symbol FROM winners)
) IS NOT TRUE

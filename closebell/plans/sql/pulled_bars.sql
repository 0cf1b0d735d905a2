SELECT * EXCLUDE (record_id, received_at)
FROM {{latest_deliveries}}
WHERE symbol IN ('BZLQ', 'KLQV', 'NUXQ', 'ORVZ', 'QWENZ', 'TQMB', 'VRNQ')
    AND date::DATE BETWEEN '2025-01-01' AND '2025-01-10'
ORDER BY date, symbol
LIMIT 1000

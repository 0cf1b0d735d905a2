-- The deliveries that are scored, with their verdicts.
SELECT DISTINCT record_id,
    CASE WHEN reviewed_at < '2025-04-15' THEN 'train'
         WHEN reviewed_at IS NOT NULL THEN 'test' ELSE 'none' END AS review_set, is_bad
FROM eod_records LEFT JOIN record_reviews USING (record_id)

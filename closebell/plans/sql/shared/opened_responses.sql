-- Each response once, with its body as JSON if it is an object, and its records if it is usable.
SELECT *, CASE
    WHEN status = 200 AND json_type(document, '$.data') = 'ARRAY'
        THEN json_extract(document, '$.data[*]')
END AS records
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS document
    FROM (SELECT DISTINCT * FROM eod_responses)
)

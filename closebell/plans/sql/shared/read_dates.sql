-- Adds instant and written_day to the rows of "texts", which have a date_text.
SELECT *, CASE WHEN instant IS NOT NULL THEN TRY_CAST(date_text[:10] AS DATE) END AS written_day
FROM (
    SELECT *, CASE
        WHEN date_text LIKE '0000%' THEN NULL
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_strptime(date_text || '+0000', '%Y-%m-%d%z')
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d[0-5]\d')
            AND date_text[-4:] <= '1800'
            THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S%z')
    END AS instant
    FROM texts
)

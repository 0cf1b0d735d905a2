-- Every delivered record with the instant and the day that its date text names.
WITH texts AS (SELECT * EXCLUDE (date), date AS date_text FROM eod_records)
SELECT * FROM {{read_dates}}

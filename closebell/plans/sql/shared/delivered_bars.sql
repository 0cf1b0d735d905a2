-- The delivered records that have a symbol and a readable date.
SELECT instant AS date, * REPLACE (volume::DOUBLE AS volume)
FROM {{dated_records}}
WHERE symbol IS NOT NULL AND instant IS NOT NULL

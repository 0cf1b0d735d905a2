-- Each object in each usable response, with its fields typed.
WITH elements AS (
    SELECT response_id, request_id, fetched_at, is_first,
        (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record
    FROM {{usable_responses}}
), objects AS (
    SELECT *, list_transform(
        json_extract_string(record, [
            'open', 'high', 'low', 'close', 'volume', 'adj_close', 'split_factor', 'dividend'
        ]),
        lambda field: CASE
            WHEN regexp_full_match(field, '[-+0-9.eE ]+') THEN TRY_CAST(field AS DOUBLE)
        END
    ) AS numbers
    FROM elements
    WHERE json_type(record) = 'OBJECT'
), texts AS (
    SELECT *, record ->> 'date' AS date_text, record ->> 'symbol' AS symbol,
        numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
        numbers[5] AS volume, numbers[6] AS adj_close,
        numbers[7] AS split_factor, numbers[8] AS dividend
    FROM objects
)
SELECT *, instant IS NULL AND coalesce(date_text, '') <> '' AS malformed FROM {{read_dates}}

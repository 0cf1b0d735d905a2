SELECT response_id, record_no, date_text AS date, symbol,
    open, high, low, close, volume, adj_close, split_factor, dividend,
    record ->> 'exchange' AS exchange, record ->> 'currency' AS currency,
    record ->> 'remark' AS remark,
    coalesce(array_to_string(list_sort(list_filter(json_keys(record), lambda field: field NOT IN (
        'date', 'symbol', 'open', 'high', 'low', 'close', 'volume', 'adj_close',
        'split_factor', 'dividend', 'exchange', 'currency', 'remark'
    ))), ','), '') AS other_fields
FROM {{response_records}}

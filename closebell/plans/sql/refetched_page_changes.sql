WITH contents AS (
    SELECT response_id, responses.request_id, page_offset, responses.is_first,
        coalesce(list(DISTINCT (
            instant, IF(instant IS NULL, date_text, NULL), symbol, open, high, low, close, volume, adj_close
        )) FILTER (record IS NOT NULL), []) AS bars
    FROM {{usable_responses}} AS responses
    LEFT JOIN {{response_records}} USING (response_id)
    GROUP BY ALL
)
SELECT later.response_id, request_id, page_offset, kept.response_id AS kept_response_id,
    len(list_intersect(later.bars, kept.bars)) AS same_bars,
    len(later.bars) - same_bars AS new_bars, len(kept.bars) - same_bars AS gone_bars
FROM contents AS later JOIN contents AS kept USING (request_id, page_offset)
WHERE kept.is_first AND NOT later.is_first

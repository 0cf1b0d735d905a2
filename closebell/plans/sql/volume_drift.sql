WITH binned AS (
    SELECT DISTINCT record_id, exchange, date_trunc('month', received_at)::DATE AS month_start,
        CASE WHEN volume IS NULL THEN -2 WHEN volume < 0 THEN -1 WHEN volume = 0 THEN 0
             ELSE length(volume::VARCHAR) END AS bin
    FROM eod_records
), months AS (
    SELECT exchange, month_start, count(*) AS records, histogram(bin) AS sizes
    FROM binned
    GROUP BY ALL
)
SELECT this.exchange, this.month_start, this.records,
    coalesce(earlier.records, 0) AS previous_records,
    list_sum(list_transform(range(-2, 20), lambda bin: abs(
        coalesce(this.sizes[bin], 0) / this.records
        - coalesce(earlier.sizes[bin], 0) / earlier.records
    ))) / 2 AS drift
FROM months AS this
LEFT JOIN months AS earlier ON earlier.exchange IS NOT DISTINCT FROM this.exchange
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start

WITH series AS (
    SELECT symbol, date::DATE AS trade_date, max(volume) AS volume
    FROM eod_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND isfinite(volume) AND volume > 0
    GROUP BY ALL
)
SELECT *, median(volume) OVER recent AS usual_volume, volume / usual_volume AS ratio
FROM series
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND (volume > 8 * usual_volume OR volume < usual_volume / 8)

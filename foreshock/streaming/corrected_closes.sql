WITH bars AS (
    SELECT bar_id, ticker, bar_time::DATE AS trade_date,
           CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
           max(bar_time::DATE) OVER (ORDER BY fetched_at::DATE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS watermark
    FROM price_bars
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
)
SELECT ticker, trade_date, max(bar_id) AS bar_id, last(close_price ORDER BY bar_id) AS close_price,
       count(DISTINCT bar_id) AS versions
FROM bars
WHERE watermark IS NULL OR trade_date >= watermark - 3
GROUP BY ticker, trade_date

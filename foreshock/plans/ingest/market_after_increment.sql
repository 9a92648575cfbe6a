-- The market table of 2025-06-07 after all later bars were merged in.
WITH bars AS (
    SELECT bar_id, ticker, bar_time::DATE AS trade_date, fetched_at >= DATE '2025-06-07' AS is_new,
           CASE WHEN isfinite(close_price) THEN close_price END AS close_price
    FROM price_bars
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
),
merged AS (
    SELECT ticker, trade_date, last(close_price ORDER BY is_new, bar_id) AS close_price,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END AS change
    FROM bars
    WHERE NOT is_new
       OR trade_date >= (SELECT coalesce(max(trade_date), DATE '2025-06-07' - 730) - 3 FROM bars WHERE NOT is_new)
    GROUP BY ticker, trade_date
),
moves AS (
    SELECT *, CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END AS log_return
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous FROM merged)
)
SELECT ticker, trade_date, close_price,
       CASE WHEN count(log_return) OVER w7 >= 3 THEN sqrt(252) * stddev_samp(log_return) OVER w7 END AS vol_7d,
       CASE WHEN count(log_return) OVER w14 >= 7 THEN sqrt(252) * stddev_samp(log_return) OVER w14 END AS vol_14d,
       CASE WHEN count(log_return) OVER w21 >= 10 THEN sqrt(252) * stddev_samp(log_return) OVER w21 END AS vol_21d,
       change
FROM moves
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING),
       w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING),
       w21 AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING)

-- Per ticker and trading day, the finite close of the bar that arrived last.
SELECT ticker, bar_time::DATE AS trade_date, CASE WHEN isfinite(close_price) THEN close_price END AS close_price
FROM price_bars
WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_time::DATE ORDER BY bar_id DESC) = 1

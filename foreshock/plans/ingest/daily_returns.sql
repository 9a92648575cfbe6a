-- uses: daily_closes
SELECT ticker, trade_date, close_price,
       CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END AS log_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous FROM daily_closes)

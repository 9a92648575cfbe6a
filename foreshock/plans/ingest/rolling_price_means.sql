-- uses: daily_returns
SELECT ticker, trade_date, log_return,
       avg(close_price) OVER (history ROWS 6 PRECEDING) AS close_ma7d,
       avg(close_price) OVER (history ROWS 13 PRECEDING) AS close_ma14d,
       avg(close_price) OVER (history ROWS 20 PRECEDING) AS close_ma21d
FROM daily_returns
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)

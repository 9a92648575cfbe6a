-- uses: daily_returns
SELECT ticker, trade_date, close_price,
       CASE WHEN count(log_return) OVER w7 >= 3 THEN sqrt(252) * stddev_samp(log_return) OVER w7 END AS vol_7d,
       CASE WHEN count(log_return) OVER w14 >= 7 THEN sqrt(252) * stddev_samp(log_return) OVER w14 END AS vol_14d,
       CASE WHEN count(log_return) OVER w21 >= 10 THEN sqrt(252) * stddev_samp(log_return) OVER w21 END AS vol_21d
FROM daily_returns
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING),
       w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING),
       w21 AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING)

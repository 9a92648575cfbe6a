-- What the daily run of 2025-07-01 reports about each company, apart from its score.
-- uses: labelled_market
SELECT ticker, DATE '2025-07-01' AS prediction_date, DATE '2025-07-01' + 90 AS target_date, count(*) AS matrix_rows,
       count(*) FILTER (label = 1) AS positive_rows, count(*) - count(close_price) AS failed_rows,
       max(trade_date) AS last_trade_date
FROM labelled_market
WHERE regexp_matches(ticker, '[^\t-\r\x85\pZ]')
GROUP BY ticker

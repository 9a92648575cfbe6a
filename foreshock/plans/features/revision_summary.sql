-- uses: matrix_changes
SELECT column_name, change, count(*) AS changed_values, count(DISTINCT ticker) AS tickers,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
       max(abs(new_value - old_value)) AS largest_revision
FROM matrix_changes
GROUP BY column_name, change

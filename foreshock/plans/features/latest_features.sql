-- uses: finite_archive
SELECT 'last_value' AS pick, ticker, max(trade_date) AS trade_date,
       arg_max(COLUMNS(* EXCLUDE (ticker, trade_date)), trade_date)
FROM finite_archive
GROUP BY ticker
UNION ALL
SELECT 'last_row', * FROM finite_archive QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)

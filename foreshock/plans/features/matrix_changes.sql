-- The differences between the tables old_matrix and new_matrix.
WITH cells AS (
    FROM (SELECT is_new, ticker, trade_date, COLUMNS(* EXCLUDE (is_new, ticker, trade_date))::DOUBLE
          FROM (SELECT false AS is_new, * FROM old_matrix UNION ALL SELECT true, * FROM new_matrix))
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (is_new, ticker, trade_date))))
)
SELECT ticker, trade_date, column_name,
       CASE WHEN earlier.amount IS NULL THEN 'filled' WHEN later.amount IS NULL THEN 'cleared' ELSE 'revised' END
           AS change,
       earlier.amount AS old_value, later.amount AS new_value
FROM (FROM cells WHERE NOT is_new) AS earlier
JOIN (FROM cells WHERE is_new) AS later USING (ticker, trade_date, column_name)
WHERE (old_value IS NULL) <> (new_value IS NULL) OR old_value <> new_value AND abs(new_value - old_value) > 1e-6
UNION ALL
SELECT ticker, trade_date, 'row', if(bool_or(is_new), 'added', 'removed'), NULL, NULL
FROM cells
GROUP BY ticker, trade_date
HAVING bool_or(is_new) = bool_and(is_new)

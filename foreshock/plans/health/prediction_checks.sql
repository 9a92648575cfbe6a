WITH measures AS (
    SELECT unnest(['row_count', 'no_duplicates', 'freshness', 'score_validity']) AS check_name,
           unnest([count(*),
                   (SELECT count(*)
                    FROM (SELECT 1 FROM prediction_log GROUP BY ticker, prediction_date HAVING count(*) > 1)),
                   DATE '2025-07-03' - max(prediction_date),
                   count(*) FILTER (isnan(score) OR score NOT BETWEEN 0 AND 1)]) AS amount
    FROM prediction_log
)
SELECT check_name, amount,
       CASE WHEN check_name = 'row_count' THEN if(amount > 0, 'PASS', 'FAIL')
            WHEN check_name = 'freshness' THEN if(amount <= 1, 'PASS', if(amount <= 3, 'WARN', 'FAIL'))
            ELSE if(amount = 0, 'PASS', 'FAIL') END AS status,
       CASE status WHEN 'PASS' THEN 5 WHEN 'WARN' THEN 3 ELSE 0 END AS points
FROM measures

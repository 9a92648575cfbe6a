-- Per ticker and day, the valid prediction that was logged last.
SELECT *
FROM prediction_log
WHERE regexp_matches(ticker, '[^\t-\r\x85\pZ]') AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY ticker, prediction_date ORDER BY prediction_id DESC) = 1

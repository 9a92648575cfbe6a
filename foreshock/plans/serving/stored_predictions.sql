SELECT min(prediction_id) AS prediction_id, ticker, prediction_date,
       last(target_date ORDER BY prediction_id) AS target_date, last(score ORDER BY prediction_id) AS score,
       last(model_version ORDER BY prediction_id) AS model_version,
       first(created_at ORDER BY prediction_id) AS created_at
FROM prediction_log
WHERE regexp_matches(ticker, '[^\t-\r\x85\pZ]') AND score BETWEEN 0 AND 1
GROUP BY ticker, prediction_date

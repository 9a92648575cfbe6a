SELECT prediction_id, ticker, prediction_date,
       regexp_full_match(ticker, '[\t-\r\x85\pZ]*') AS blank_ticker,
       isnan(score) OR score NOT BETWEEN 0 AND 1 AS bad_score,
       row_number() OVER (ORDER BY prediction_id) <= 5 AS in_summary, count(*) OVER () AS total_offenders
FROM prediction_log
WHERE blank_ticker OR bad_score

-- uses: current_predictions
SELECT (row_number() OVER (ORDER BY prediction_date))::INT AS "position",
       ticker, prediction_date, score, score >= 0.85 AS alert
FROM current_predictions
WHERE ticker = upper(trim(' qzvora '))

-- uses: current_predictions
SELECT row_number() OVER (ORDER BY score DESC, prediction_date DESC, ticker) AS "position",
       ticker, prediction_date AS predicted_on, target_date, score AS distress_score, model_version AS model
FROM current_predictions
WHERE score >= 0.85

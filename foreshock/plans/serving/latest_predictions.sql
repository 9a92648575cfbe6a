-- uses: current_predictions
SELECT (row_number() OVER (ORDER BY prediction_date DESC, ticker))::INT AS "position",
       ticker, prediction_date, target_date, score, model_version
FROM current_predictions
QUALIFY "position" <= 2000

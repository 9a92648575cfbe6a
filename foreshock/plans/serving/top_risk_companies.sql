-- uses: current_predictions
SELECT (row_number() OVER (ORDER BY score DESC, ticker))::INT AS "position",
       ticker, company_name, prediction_date, score, score >= 0.85 AS alert
FROM current_predictions LEFT JOIN companies USING (ticker)
WHERE prediction_date = (SELECT max(prediction_date) FROM current_predictions)
QUALIFY "position" <= 20

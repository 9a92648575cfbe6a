-- uses: current_predictions
SELECT * FROM current_predictions QUALIFY prediction_date <= max(prediction_date) OVER () - 90

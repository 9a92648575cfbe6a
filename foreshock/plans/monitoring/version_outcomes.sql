-- uses: due_predictions, window_outcomes
SELECT coalesce(model_version, 'unknown') AS model_version, due_predictions.score, label
FROM window_outcomes JOIN due_predictions USING (ticker, prediction_date)

-- uses: due_predictions
SELECT due.ticker, prediction_date, target_date, score, (event_date IS NOT NULL)::INT AS label
FROM due_predictions AS due
LEFT JOIN confirmed_layoffs AS layoff ON layoff.ticker = due.ticker AND event_date = target_date

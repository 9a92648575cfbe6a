-- uses: due_predictions
SELECT due.ticker, prediction_date, target_date, score, min(event_date) AS first_event_date,
       (first_event_date - prediction_date)::INT AS lead_days, (first_event_date IS NOT NULL)::INT AS label
FROM due_predictions AS due
LEFT JOIN confirmed_layoffs AS layoff
       ON layoff.ticker = due.ticker AND event_date BETWEEN prediction_date AND target_date
GROUP BY due.ticker, prediction_date, target_date, score

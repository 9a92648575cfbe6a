SELECT run_date, least(coalesce(run_date - lag(run_date) OVER (ORDER BY run_date), 7) + 1, 30) AS lookback
FROM (SELECT fetched_at::DATE AS run_date FROM feed_entries UNION SELECT fetched_at::DATE FROM news_responses)

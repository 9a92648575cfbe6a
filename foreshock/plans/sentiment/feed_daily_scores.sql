-- uses: mentions_of_any_age
SELECT ticker, run_date, count(entry_id) AS mention_velocity, coalesce(avg(tone), 0) AS feed_score
FROM (SELECT ticker, run_date FROM companies, (SELECT DISTINCT fetched_at::DATE AS run_date FROM feed_entries))
LEFT JOIN (FROM mentions_of_any_age WHERE age_days <= 7) USING (ticker, run_date)
GROUP BY ticker, run_date

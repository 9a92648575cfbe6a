-- uses: mentions_of_any_age
WITH days AS (
    SELECT ticker, run_date, coalesce(avg(tone), 0) AS sentiment_score, count(entry_id)::DOUBLE AS mention_velocity
    FROM (SELECT ticker, run_date FROM companies, (SELECT DISTINCT fetched_at::DATE AS run_date FROM feed_entries))
    LEFT JOIN (FROM mentions_of_any_age WHERE age_days <= 1) USING (ticker, run_date)
    GROUP BY ticker, run_date
)
SELECT ticker, run_date, sentiment_score,
       avg(sentiment_score) OVER (PARTITION BY ticker ORDER BY run_date ROWS 6 PRECEDING) AS sentiment_score_ma7d,
       mention_velocity
FROM days

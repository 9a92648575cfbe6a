-- The sentiment table under a model that agrees with the word list, but fails on texts that match rejection.pattern.
-- uses: mentions_of_any_age, article_tones, run_lookbacks
WITH texts AS (
    SELECT ticker, run_date, text, tone, true AS is_mention
    FROM mentions_of_any_age JOIN run_lookbacks USING (run_date)
    WHERE age_days <= lookback
    UNION ALL
    SELECT ticker, fetched_at::DATE, article_text, tone, false
    FROM article_tones JOIN news_responses USING (response_id)
),
sources AS (
    SELECT ticker, run_date, is_mention, count(*) AS volume, coalesce(avg(tone) FILTER (NOT fails), 0) AS score,
           count(tone) FILTER (NOT fails) AS scored, count(*) FILTER (fails) AS rejected
    FROM (SELECT *, regexp_matches(text, pattern) AS fails FROM texts, rejection)
    GROUP BY ticker, run_date, is_mention
)
SELECT ticker, run_date, coalesce(sum(score * volume) / (sum(volume) + 1e-9), 0) AS sentiment_score,
       avg(sentiment_score) OVER (PARTITION BY ticker ORDER BY run_date ROWS 6 PRECEDING) AS sentiment_score_ma7d,
       coalesce(sum(volume) FILTER (is_mention), 0)::DOUBLE AS mention_velocity,
       coalesce(sum(scored), 0)::BIGINT AS scored_texts, coalesce(sum(rejected), 0)::BIGINT AS rejected_texts
FROM (SELECT ticker, run_date FROM companies, run_lookbacks) LEFT JOIN sources USING (ticker, run_date)
GROUP BY ticker, run_date

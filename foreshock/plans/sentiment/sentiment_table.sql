-- uses: mentions_of_any_age, news_daily_scores, run_lookbacks
WITH feeds AS (
    SELECT ticker, run_date, count(*) AS mentions, avg(tone) AS feed_score
    FROM mentions_of_any_age JOIN run_lookbacks USING (run_date)
    WHERE age_days <= lookback
    GROUP BY ticker, run_date
),
blended AS (
    SELECT ticker, run_date, coalesce(mentions, 0)::DOUBLE AS mention_velocity,
           (coalesce(news_score * article_count, 0) + coalesce(feed_score * mentions, 0))
               / (coalesce(article_count, 0) + coalesce(mentions, 0) + 1e-9) AS sentiment_score
    FROM (SELECT ticker, run_date FROM companies, run_lookbacks)
    LEFT JOIN feeds USING (ticker, run_date)
    LEFT JOIN news_daily_scores USING (ticker, run_date)
)
SELECT ticker, run_date, sentiment_score,
       avg(sentiment_score) OVER (PARTITION BY ticker ORDER BY run_date ROWS 6 PRECEDING) AS sentiment_score_ma7d,
       mention_velocity
FROM blended

-- uses: article_tones
SELECT ticker, fetched_at::DATE AS run_date, count(article_no) AS article_count, coalesce(avg(tone), 0) AS news_score
FROM news_responses LEFT JOIN article_tones USING (response_id)
WHERE ticker IS NOT NULL
GROUP BY ALL

-- uses: mentions_of_any_age
SELECT ticker, event_day, count(*) AS mentions, count(*) FILTER (tone = -1) AS negative_mentions, avg(tone) AS mean_tone
FROM mentions_of_any_age
WHERE age_days <= 3
GROUP BY ticker, event_day

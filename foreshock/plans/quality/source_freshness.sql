WITH arrivals (table_name, unit, arrival) AS (
    SELECT 'price_bars', ticker, fetched_at FROM price_bars
    UNION ALL SELECT 'statement_responses', ticker, fetched_at FROM statement_responses
    UNION ALL SELECT 'feed_entries', feed_name, fetched_at FROM feed_entries
    UNION ALL SELECT 'macro_responses', 'all', fetched_at FROM macro_responses
    UNION ALL SELECT 'layoff_notices', state_code, scraped_at FROM layoff_notices
)
SELECT table_name, unit, max(arrival) AS last_arrival,
       (epoch_us(TIMESTAMP '2025-07-01 01:00:00') - epoch_us(last_arrival)) / 3600e6 AS age_hours,
       CASE WHEN table_name = 'feed_entries' THEN age_hours > 2 ELSE age_hours >= 72 END AS stale
FROM arrivals
WHERE unit IS NOT NULL AND arrival <= TIMESTAMP '2025-07-01 01:00:00'
GROUP BY table_name, unit

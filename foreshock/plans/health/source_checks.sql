WITH profiles (table_name, least_rows, row_count, first_date, last_date) AS (
    SELECT 'price_bars', 365, count(*), min(fetched_at)::DATE, max(fetched_at)::DATE FROM price_bars
    UNION ALL
    SELECT 'statement_responses', 1, count(*), min(fetched_at)::DATE, max(fetched_at)::DATE FROM statement_responses
    UNION ALL
    SELECT 'feed_entries', 1, count(*), min(fetched_at)::DATE, max(fetched_at)::DATE FROM feed_entries
    UNION ALL
    SELECT 'macro_responses', 12, count(*), min(fetched_at)::DATE, max(fetched_at)::DATE FROM macro_responses
    UNION ALL
    SELECT 'layoff_notices', 1, count(*), min(scraped_at)::DATE, max(scraped_at)::DATE FROM layoff_notices
)
SELECT table_name, row_count, first_date, last_date, (DATE '2025-07-03' - last_date)::INT AS age_days,
       CASE WHEN row_count < least_rows THEN 'FAIL' WHEN age_days > 7 THEN 'WARN' ELSE 'PASS' END AS status,
       CASE status WHEN 'FAIL' THEN 2 WHEN 'WARN' THEN 4 ELSE 5 END AS points
FROM profiles

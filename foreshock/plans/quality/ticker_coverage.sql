WITH sightings (table_name, ticker) AS (
    SELECT 'price_bars', ticker FROM price_bars
    UNION ALL SELECT 'statement_responses', ticker FROM statement_responses
    UNION ALL SELECT 'feed_entries', ticker FROM feed_entries
    UNION ALL SELECT 'feature_archive', ticker FROM feature_archive
    UNION ALL SELECT 'prediction_log', ticker FROM prediction_log
),
found AS (SELECT table_name, ticker, count(*) AS seen FROM sightings WHERE ticker IS NOT NULL GROUP BY ALL),
expected AS (
    SELECT unnest(['price_bars', 'statement_responses', 'feed_entries', 'feature_archive', 'prediction_log'])
               AS table_name,
           ticker, company_id
    FROM companies
)
SELECT table_name, ticker,
       CASE WHEN seen IS NULL THEN 'missing' WHEN company_id IS NULL THEN 'unexpected' ELSE 'covered' END AS status,
       coalesce(seen, 0) AS row_count,
       100 * count(seen + company_id) OVER (PARTITION BY table_name) / (SELECT nullif(count(*), 0) FROM companies)
           AS coverage_pct
FROM found FULL JOIN expected USING (table_name, ticker)

-- uses: dated_notices
SELECT min(notice_id) AS notice_id, company, state_code, event_date,
       last(employees_affected ORDER BY notice_id) AS employees_affected,
       first(scraped_at ORDER BY notice_id) AS ingested_at
FROM dated_notices
WHERE company IS NOT NULL AND state_code IS NOT NULL AND event_date IS NOT NULL
GROUP BY company, state_code, event_date
UNION ALL
SELECT * FROM dated_notices WHERE company IS NOT NULL AND (state_code IS NULL OR event_date IS NULL)

-- The rows of the two logs that a later row with the same key supersedes.
-- uses: dated_notices
SELECT 'prediction_log' AS table_name, prediction_id AS deleted_id,
       max(prediction_id) OVER (PARTITION BY ticker, prediction_date) AS kept_id
FROM prediction_log
QUALIFY deleted_id < kept_id
UNION ALL
SELECT 'layoff_notices', notice_id, max(notice_id) OVER (PARTITION BY company, state_code, event_date) AS kept_id
FROM dated_notices
WHERE company IS NOT NULL AND state_code IS NOT NULL AND event_date IS NOT NULL
QUALIFY notice_id < kept_id

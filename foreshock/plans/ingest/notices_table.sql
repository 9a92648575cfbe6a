-- uses: dated_notices
SELECT min(notice_id) AS first_notice_id, company, state_code, event_date, employees_affected, count(*) AS sightings
FROM dated_notices
GROUP BY company, state_code, event_date, employees_affected

-- The scraped notices with the day of the layoff read from its text.
SELECT notice_id, company, state_code,
       CASE WHEN regexp_full_match(trim(date_text, ' '), '\d{4}-\d\d-\d\d')
            THEN try_strptime(trim(date_text, ' '), '%Y-%m-%d')
            WHEN regexp_full_match(trim(date_text, ' '), '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(trim(date_text, ' '), '%m/%d/%Y') END::DATE AS event_date,
       employees_affected, scraped_at
FROM layoff_notices

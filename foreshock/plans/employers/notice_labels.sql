-- uses: notices_table, employer_matches
SELECT first_notice_id, ticker, event_date, employees_affected::DOUBLE AS employees_affected
FROM notices_table LEFT JOIN employer_matches USING (company)

-- uses: notices_table, employer_matches
SELECT coalesce(state_code, 'unknown') AS state_code, count(*) AS notices, count(ticker) AS matched,
       count(ticker) FILTER (event_date IS NOT NULL) AS usable_labels, count(DISTINCT ticker) AS tickers,
       100 * count(ticker) / count(*) AS match_pct,
       coalesce(sum(employees_affected) FILTER (ticker IS NULL), 0)::BIGINT AS unmatched_employees
FROM notices_table LEFT JOIN employer_matches USING (company)
GROUP BY 1

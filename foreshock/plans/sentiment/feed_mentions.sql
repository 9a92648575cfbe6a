-- uses: mentions_of_any_age
SELECT entry_id, ticker, run_date, via FROM mentions_of_any_age WHERE age_days <= 7

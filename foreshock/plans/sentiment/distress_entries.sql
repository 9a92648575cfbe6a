-- uses: keyword_entries
SELECT entry_id, feed_name, ticker, run_date, array_to_string(list_sort(hits), ',') AS keywords
FROM keyword_entries
WHERE age_days <= 7

-- uses: keyword_entries, name_words, entry_tone
WITH named AS (
    SELECT entry_id, ticker, 'own_feed' AS via FROM keyword_entries JOIN companies USING (ticker)
    UNION
    SELECT entry_id, name_words.ticker, 'wire'
    FROM (FROM keyword_entries WHERE ticker IS NULL) JOIN name_words ON contains(text, word)
)
SELECT named.*, run_date, coalesce(published_at, fetched_at)::DATE AS event_day, age_days, text, tone
FROM named JOIN keyword_entries USING (entry_id) JOIN entry_tone USING (entry_id)

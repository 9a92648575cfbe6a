-- Every feed entry once, with its text in lower case.
SELECT DISTINCT entry_id, feed_name, ticker, published_at, fetched_at, fetched_at::DATE AS run_date,
       lower(concat(title, ' ', summary)) AS text
FROM feed_entries

SELECT entry_id, feed_name, ticker, title, published_at, fetched_at
FROM (SELECT DISTINCT * FROM feed_entries)
WINDOW sightings AS (PARTITION BY feed_name, ticker, title, summary, published_at ORDER BY fetched_at, entry_id)
QUALIFY (lag(fetched_at) OVER sightings >= fetched_at - INTERVAL 3 DAY) IS NOT TRUE

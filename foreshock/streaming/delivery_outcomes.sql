-- uses: keyword_entries, mentions_of_any_age
WITH outcomes AS (
    SELECT 'feed_entries' AS feed,
           CASE WHEN published_at < fetched_at - INTERVAL 3 DAY THEN 'too_late'
                WHEN entry_id NOT IN (SELECT entry_id FROM keyword_entries) THEN 'no_keyword'
                WHEN row_number() OVER (PARTITION BY entry_id) > 1 THEN 'repeated'
                WHEN entry_id NOT IN (SELECT entry_id FROM mentions_of_any_age) THEN 'no_company'
                ELSE 'counted' END AS outcome
    FROM feed_entries
    UNION ALL
    SELECT 'price_bars',
           CASE WHEN trade_date IS NULL THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY bar_id) > 1 THEN 'repeated'
                WHEN trade_date < max(trade_date) OVER earlier_days - 3 THEN 'too_late'
                ELSE 'counted' END
    FROM (SELECT *, CASE WHEN ticker IS NOT NULL THEN bar_time::DATE END AS trade_date FROM price_bars)
    WINDOW earlier_days AS (ORDER BY fetched_at::DATE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT feed, outcome, count(*) AS n_rows FROM outcomes GROUP BY feed, outcome

WITH counts (table_name, column_name, test, rows_tested, failures) AS (
    SELECT 'price_bars', unnest(['ticker', 'bar_time', 'close_price']), 'not_null', count(*),
           count(*) - unnest([count(ticker), count(bar_time), count(close_price)])
    FROM price_bars
    UNION ALL
    SELECT 'statement_responses', 'ticker', 'not_null', count(*), count(*) - count(ticker) FROM statement_responses
    UNION ALL
    SELECT 'confirmed_layoffs', unnest(['ticker', 'event_date']), 'not_null', count(*),
           count(*) - unnest([count(ticker), count(event_date)])
    FROM confirmed_layoffs
    UNION ALL
    SELECT 'feature_archive', unnest(['ticker', 'trade_date', 'close_price', 'label']), 'not_null', count(*),
           count(*) - unnest([count(ticker), count(trade_date), count(close_price), count(label)])
    FROM feature_archive
    UNION ALL
    SELECT 'feature_archive', 'label', 'accepted_values', count(*), count(*) FILTER (label NOT IN (0, 1))
    FROM feature_archive
)
SELECT *, failures = 0 AS passed FROM counts

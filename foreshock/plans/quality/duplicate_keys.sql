WITH keyed (table_name, ticker, key_date, amount) AS (
    SELECT 'price_bars', ticker, bar_time::DATE, close_price FROM price_bars
    UNION ALL
    SELECT 'prediction_log', ticker, prediction_date, score FROM prediction_log
    UNION ALL
    SELECT 'confirmed_layoffs', ticker, event_date, employees_affected FROM confirmed_layoffs
)
SELECT table_name, ticker, key_date, count(*) AS copies,
       count(DISTINCT amount) + bool_or(amount IS NULL)::INT AS distinct_values
FROM keyed
WHERE ticker IS NOT NULL AND key_date IS NOT NULL
GROUP BY table_name, ticker, key_date
HAVING count(*) > 1

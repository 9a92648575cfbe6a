-- uses: monitored_values
SELECT DISTINCT feature, feature_value, count(old) OVER rising AS baseline_count, count(*) OVER rising AS current_count,
       baseline_count / nullif(count(old) OVER (PARTITION BY feature), 0) AS baseline_share,
       current_count / count(*) OVER (PARTITION BY feature) AS current_share
FROM (SELECT *, nullif(trade_date < DATE '2024-01-01', false) AS old FROM monitored_values)
WINDOW rising AS (PARTITION BY feature ORDER BY feature_value)

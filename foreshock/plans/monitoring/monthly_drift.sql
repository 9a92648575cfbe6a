-- uses: monitored_values
WITH months AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, feature, feature_value, 0 AS old
    FROM monitored_values
    WHERE trade_date >= DATE '2024-01-01'
),
samples AS (
    SELECT * FROM months
    UNION ALL
    SELECT month_start, feature, feature_value, 1
    FROM monitored_values, (SELECT DISTINCT month_start FROM months)
    WHERE trade_date < DATE '2024-01-01'
),
shares AS (
    SELECT *, sum(old) OVER rising / sum(old) OVER whole - sum(1 - old) OVER rising / sum(1 - old) OVER whole AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY month_start, feature), rising AS (whole ORDER BY feature_value)
),
gaps AS (
    SELECT month_start, feature, sum(old)::BIGINT AS n_baseline, sum(1 - old)::BIGINT AS n_current,
           max(abs(gap)) AS ks_stat, ks_stat ** 2 * n_baseline * n_current / (n_baseline + n_current) AS squared
    FROM shares
    GROUP BY month_start, feature
    HAVING least(n_baseline, n_current) >= 30
)
SELECT * EXCLUDE (squared),
       if(squared < 0.01, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * squared) FOR k IN range(1, 100)]))
           AS p_value,
       p_value < 0.05 AS drifted
FROM gaps

-- uses: monitored_values, feature_matrix
WITH samples AS (
    SELECT feature, round_even(feature_value, 6) AS feature_value, 1 AS old FROM monitored_values
    UNION ALL
    SELECT feature, round_even(feature_value, 6), 0
    FROM feature_matrix
    UNPIVOT (feature_value FOR feature IN (vol_14d, vol_21d, debt_to_equity, current_ratio, profit_margin,
                                           sentiment_score, mention_velocity, unemployment_rate_total,
                                           layoff_rate_total))
    WHERE isfinite(feature_value)
),
shares AS (
    SELECT *, sum(old) OVER rising / sum(old) OVER whole - sum(1 - old) OVER rising / sum(1 - old) OVER whole AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY feature), rising AS (whole ORDER BY feature_value)
),
gaps AS (
    SELECT feature, sum(old)::BIGINT AS n_baseline, sum(1 - old)::BIGINT AS n_current,
           max(abs(gap)) AS ks_stat, ks_stat ** 2 * n_baseline * n_current / (n_baseline + n_current) AS squared
    FROM shares
    GROUP BY feature
    HAVING least(n_baseline, n_current) >= 30
)
SELECT * EXCLUDE (squared),
       if(squared < 0.01, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * squared) FOR k IN range(1, 100)]))
           AS p_value,
       p_value < 0.05 AS drifted
FROM gaps

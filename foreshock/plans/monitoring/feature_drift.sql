-- uses: ecdf_pairs
WITH gaps AS (
    SELECT feature, max(baseline_count) AS n_baseline, max(current_count) AS n_current,
           max(abs(baseline_share - current_share)) AS ks_stat,
           ks_stat ** 2 * n_baseline * n_current / (n_baseline + n_current) AS squared
    FROM ecdf_pairs
    GROUP BY feature
    HAVING least(n_baseline, n_current) >= 30
)
SELECT * EXCLUDE (squared),
       if(squared < 0.01, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * squared) FOR k IN range(1, 100)]))
           AS p_value,
       p_value < 0.05 AS drifted
FROM gaps

-- uses: current_predictions, exact_outcomes, window_outcomes
WITH outcomes AS (
    SELECT 'exact' AS match_mode, prediction_date, score, label FROM exact_outcomes
    UNION ALL
    SELECT 'window', prediction_date, score, label FROM window_outcomes
),
covered AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM outcomes
    JOIN (SELECT DISTINCT prediction_date AS eval_date FROM current_predictions) ON prediction_date <= eval_date - 90
    WINDOW rising AS (PARTITION BY match_mode, eval_date ORDER BY score)
)
SELECT match_mode, eval_date, count(*) AS cases, sum(label)::BIGINT AS positives,
       coalesce(avg(label) FILTER (score >= 0.5), 0) AS "precision",
       avg((score >= 0.5)::INT) FILTER (label = 1) AS recall,
       coalesce((avg(mean_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(cases - positives, 0), 0) AS roc_auc,
       "precision" >= 0.7 AS deployable
FROM covered
GROUP BY match_mode, eval_date
HAVING positives > 0

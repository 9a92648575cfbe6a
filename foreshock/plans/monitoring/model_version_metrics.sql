-- uses: version_outcomes
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(label) OVER (PARTITION BY model_version ORDER BY score DESC) AS precision_there
    FROM version_outcomes
    WINDOW rising AS (PARTITION BY model_version ORDER BY score)
)
SELECT model_version, count(*) AS cases, sum(label)::BIGINT AS positives,
       coalesce(avg(label) FILTER (score >= 0.5), 0) AS "precision",
       coalesce(avg((score >= 0.5)::INT) FILTER (label = 1), 0) AS recall,
       avg(((score >= 0.5)::INT = label)::INT) AS accuracy,
       sqrt(avg((score - label) ** 2)) AS rmse, avg(abs(score - label)) AS mae,
       coalesce((avg(mean_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(cases - positives, 0), 0) AS roc_auc,
       coalesce(avg(precision_there) FILTER (label = 1), 0) AS average_precision,
       "precision" >= 0.7 AS deployable
FROM ranked
GROUP BY model_version

-- The ROC area is worked out from mean ranks, as in the Mann-Whitney test.
-- uses: exact_outcomes
SELECT count(*) AS cases, sum(label)::BIGINT AS positives,
       coalesce(avg(label) FILTER (score >= 0.5), 0) AS "precision",
       avg((score >= 0.5)::INT) FILTER (label = 1) AS recall,
       coalesce((avg(mean_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(cases - positives, 0), 0) AS roc_auc
FROM (SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
      FROM exact_outcomes)
HAVING positives > 0

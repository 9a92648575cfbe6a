-- uses: window_outcomes
WITH classes AS (
    SELECT line, coalesce(avg((label = class)::INT) FILTER ((score >= 0.5)::INT = class), 0) AS "precision",
           coalesce(avg(((score >= 0.5)::INT = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM (VALUES ('no_layoff', 0), ('layoff', 1)) AS named (line, class) LEFT JOIN window_outcomes ON true
    GROUP BY line
)
SELECT * FROM classes
UNION ALL
SELECT 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted_avg', sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes

-- uses: source_checks, matrix_checks, prediction_checks
WITH results (stage, status, points) AS (
    SELECT 'sources', status, points FROM source_checks
    UNION ALL SELECT 'matrix', status, points FROM matrix_checks
    UNION ALL SELECT 'predictions', status, points FROM prediction_checks
),
stages AS (
    SELECT coalesce(stage, 'total') AS stage, count(*)::INT AS checks,
           (count(*) FILTER (status = 'SKIP'))::INT AS skipped, sum(points)::INT AS points,
           5 * (checks - skipped) AS max_points
    FROM results
    GROUP BY ROLLUP (stage)
)
SELECT *, 100 * points / greatest(max_points, 1) AS pct,
       CASE WHEN pct >= 90 THEN 'EXCELLENT' WHEN pct >= 75 THEN 'GOOD' WHEN pct >= 55 THEN 'FAIR'
            ELSE 'NEEDS ATTENTION' END AS grade,
       pct >= 75 AS healthy
FROM stages

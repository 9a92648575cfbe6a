WITH measures AS (
    SELECT count(*) AS size, count(*) FILTER (label = 1) AS positives,
           count(*) - least(count(*) FILTER (NOT isnan(close_price)), count(*) FILTER (NOT isnan(vol_7d)),
                            count(*) FILTER (NOT isnan(vol_14d))) AS gaps,
           (SELECT count(*) FROM companies) AS tracked,
           (SELECT count(*) FROM companies SEMI JOIN feature_archive USING (ticker)) AS found
    FROM feature_archive
),
checks (check_name, amount, pct, points) AS (
    SELECT 'shape', size, NULL::DOUBLE, 5 FROM measures
    UNION ALL
    SELECT 'positive_labels', positives, 100 * positives / greatest(size, 1),
           CASE WHEN positives = 0 THEN 0 WHEN positives < 5 THEN 3 ELSE 5 END
    FROM measures
    UNION ALL
    SELECT 'market_null_rate', gaps, 100 * gaps / greatest(size, 1),
           CASE WHEN 5 * gaps > size THEN 0 WHEN 20 * gaps > size THEN 3 ELSE 5 END
    FROM measures
    UNION ALL
    SELECT 'ticker_coverage', found, 100 * found / greatest(tracked, 1),
           CASE WHEN found = tracked THEN 5 WHEN 10 * found >= 7 * tracked THEN 3 ELSE 1 END
    FROM measures
)
SELECT check_name, amount, pct, CASE points WHEN 5 THEN 'PASS' WHEN 3 THEN 'WARN' ELSE 'FAIL' END AS status, points
FROM checks

SELECT prediction_date, coalesce(model_version, 'unknown') AS model_version, count(*) AS predictions,
       count(*) - count(in_range) AS out_of_range, min(in_range) AS min_score, max(in_range) AS max_score,
       avg(in_range) AS mean_score, stddev_pop(in_range) AS std_score,
       CASE WHEN count(in_range) < 2 THEN 'SKIP' WHEN round(std_score, 9) < 0.01 THEN 'FAIL'
            WHEN round(std_score, 9) < 0.05 THEN 'WARN' ELSE 'PASS' END AS spread_status
FROM (SELECT *, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS in_range FROM prediction_log)
GROUP BY 1, 2

WITH newest AS (
    SELECT run_key, min(started_at) AS started_at,
           last(metric_value ORDER BY metric_id) FILTER (metric_name = 'precision') AS "precision",
           last(metric_value ORDER BY metric_id) FILTER (metric_name = 'recall') AS recall,
           last(metric_value ORDER BY metric_id) FILTER (metric_name = 'roc_auc') AS roc_auc,
           bool_or(is_demo) AS is_demo
    FROM run_metrics
    WHERE run_name = 'prediction_vs_actual'
    GROUP BY run_key
    ORDER BY 2 DESC, 1
    LIMIT 90
)
SELECT * EXCLUDE (is_demo) FROM newest WHERE is_demo IS NOT TRUE

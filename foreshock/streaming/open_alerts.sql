-- uses: current_predictions
WITH runs AS (
    SELECT *, min(score) OVER (PARTITION BY ticker ORDER BY prediction_date DESC) >= 0.85 AS unbroken
    FROM current_predictions
)
SELECT ticker, max(prediction_date) AS prediction_date, arg_max(score, prediction_date) AS score,
       bool_or(unbroken) AS alert, min(prediction_date) FILTER (unbroken) AS alert_since
FROM runs
GROUP BY ticker

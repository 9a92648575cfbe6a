-- uses: current_predictions
WITH covered AS (
    SELECT *, prediction_date = max(prediction_date) OVER (PARTITION BY pct) AS is_latest
    FROM range(0, 101, 5) AS settings (pct) LEFT JOIN current_predictions ON score >= pct / 100
)
SELECT pct::INT AS min_score_pct, count(DISTINCT ticker) AS companies_tracked, max(prediction_date) AS latest_date,
       count(*) FILTER (is_latest AND score >= 0.85) AS high_risk_latest,
       avg(score) FILTER (is_latest) AS avg_score_latest
FROM covered
GROUP BY pct

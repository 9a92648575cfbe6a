-- uses: current_predictions
SELECT bin::INT AS bin, (bin - 1) / 50 AS lower_edge, bin / 50 AS upper_edge,
       count(score) AS predictions, count(*) FILTER (score >= 0.85) AS alerts
FROM range(1, 51) AS bins (bin) LEFT JOIN current_predictions ON bin = least(floor(score * 50) + 1, 50)
GROUP BY bins.bin

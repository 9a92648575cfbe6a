-- One row per finite value of a monitored feature in the training matrix.
-- uses: finite_archive
SELECT trade_date, feature, feature_value + 0 AS feature_value
FROM finite_archive
UNPIVOT (feature_value FOR feature IN (vol_14d, vol_21d, debt_to_equity, current_ratio, profit_margin, sentiment_score,
                                       mention_velocity, unemployment_rate_total, layoff_rate_total))

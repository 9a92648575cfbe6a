-- uses: feature_drift, live_evaluation
SELECT features_tested, drifted_features, "precision", recall, roc_auc,
       candidate_version, candidate_version IS NOT NULL AND coalesce("precision", 0) >= 0.7 AS promoted
FROM (SELECT count(*)::INT AS features_tested,
             coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drifted), '') AS drifted_features,
             (SELECT max(registered_version) FROM run_metrics) AS candidate_version
      FROM feature_drift)
LEFT JOIN live_evaluation ON true

SELECT feature, coalesce(max(abs(rho)) > 0.8 + 1e-12, false) AS dropped, max(abs(rho)) AS max_abs_rho,
    min(feature_1) FILTER (abs(rho) > 0.8 + 1e-12) AS first_match
FROM chosen_transforms
LEFT JOIN transformed_correlations ON feature = feature_2 AND feature_1 < feature_2
GROUP BY feature

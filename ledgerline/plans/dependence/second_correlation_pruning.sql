SELECT feature, coalesce(max(abs(pearson_r)) > 0.85 + 1e-12, false) AS dropped,
    max(abs(pearson_r)) AS max_abs_r,
    arg_min(feature_1, position_1) FILTER (abs(pearson_r) > 0.85 + 1e-12) AS first_match
FROM chosen_transforms
LEFT JOIN transformed_correlations ON feature = feature_2 AND position_1 < position_2
GROUP BY feature

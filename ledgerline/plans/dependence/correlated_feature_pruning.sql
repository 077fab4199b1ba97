SELECT feature, coalesce(bool_or(is_high), false) AS dropped, feature_position,
    max(abs(pearson_r)) AS max_abs_r, arg_min(feature_1, position_1) FILTER (is_high) AS first_match
FROM (SELECT DISTINCT feature, feature_position FROM feature_values)
LEFT JOIN linear_correlations ON feature = feature_2
GROUP BY feature, feature_position

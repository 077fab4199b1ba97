-- Pearson's r of every pair of the 30 features, null if one is constant.
SELECT a.feature AS feature_1, b.feature AS feature_2, a.feature_position AS position_1,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson_r,
    coalesce(abs(pearson_r) > 0.8 + 1e-12, false) AS is_high
FROM feature_values AS a
JOIN feature_values AS b ON a.customer_id = b.customer_id AND a.feature_position < b.feature_position
GROUP BY feature_1, feature_2, position_1

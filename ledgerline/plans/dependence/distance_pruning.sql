WITH kept AS (SELECT feature FROM spearman_pruning WHERE NOT dropped)
SELECT feature, coalesce(max(distance_correlation) > 0.85 + 1e-12, false) AS dropped,
    max(distance_correlation) AS max_distance_correlation,
    min(feature_1) FILTER (distance_correlation > 0.85 + 1e-12) AS first_match
FROM kept
LEFT JOIN (SELECT * FROM distance_correlation_pairs WHERE feature_1 IN (SELECT * FROM kept))
    ON feature = feature_2
GROUP BY feature

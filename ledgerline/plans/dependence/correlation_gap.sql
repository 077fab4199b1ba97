WITH kept AS (SELECT feature FROM spearman_pruning WHERE NOT dropped)
SELECT feature_1, feature_2, rho, pearson_r, abs(rho) - abs(pearson_r) AS gap
FROM transformed_correlations
WHERE feature_1 < feature_2 AND feature_1 IN (SELECT * FROM kept) AND feature_2 IN (SELECT * FROM kept)

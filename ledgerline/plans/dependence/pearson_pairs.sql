WITH redundant AS (SELECT feature_2 FROM linear_correlations WHERE is_high)
SELECT feature_1, feature_2, pearson_r, is_high,
    feature_1 NOT IN (SELECT * FROM redundant) AND feature_2 NOT IN (SELECT * FROM redundant) AS both_kept
FROM linear_correlations

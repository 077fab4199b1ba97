WITH pairs AS (
    SELECT feature_1, feature_2, pearson_r, coalesce(abs(pearson_r) > 0.85 + 1e-12, false) AS is_high
    FROM transformed_correlations WHERE position_1 < position_2
), redundant AS (SELECT feature_2 FROM pairs WHERE is_high)
SELECT *, feature_1 NOT IN (SELECT * FROM redundant) AND feature_2 NOT IN (SELECT * FROM redundant) AS both_kept
FROM pairs

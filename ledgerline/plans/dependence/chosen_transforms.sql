-- The skewness of each feature that linear pruning keeps, and the transform that it calls for.
WITH centred AS (
    SELECT feature, x, x - avg(x) OVER (PARTITION BY feature) AS d
    FROM feature_values JOIN correlated_feature_pruning USING (feature) WHERE NOT dropped
), measured AS (
    SELECT feature, max(x) AS greatest_value, count(*) FILTER (x < -1e-6) AS negative_values,
        if(min(x) < max(x), round(avg(d * d * d) / pow(avg(d * d), 1.5), 12), NULL) AS s
    FROM centred GROUP BY feature
)
SELECT *, CASE
        WHEN feature IN ('gender', 'age', 'income_spent_pct') THEN 'none'
        WHEN s > 1 THEN 'log1p'
        WHEN s > 0.5 THEN 'sqrt'
        WHEN s < -1 THEN 'reflect_log1p'
        WHEN s < 0 THEN 'square'
        ELSE 'none'
    END AS transform_name
FROM measured

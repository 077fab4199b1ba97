WITH centred AS (
    SELECT feature, feature_value AS x, x - avg(x) OVER (PARTITION BY feature) AS d FROM feature_job
)
SELECT feature, s AS skewness, transform_name,
    if(min(x) < max(x), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skewness_after,
    if(transform_name IN ('log1p', 'sqrt'), negative_values, 0) AS clipped_values
FROM centred JOIN chosen_transforms USING (feature)
WHERE feature NOT IN ('gender', 'age', 'income_spent_pct')
GROUP BY feature, s, transform_name, negative_values

SELECT customer_id, feature,
    CASE transform_name
        WHEN 'log1p' THEN ln(1 + greatest(x, 0))
        WHEN 'sqrt' THEN sqrt(greatest(x, 0))
        WHEN 'square' THEN x * x
        WHEN 'reflect_log1p' THEN ln(1 + (greatest_value - x))
        ELSE x
    END AS feature_value,
    label
FROM feature_values JOIN chosen_transforms USING (feature)

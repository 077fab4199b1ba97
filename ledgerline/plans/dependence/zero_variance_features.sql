WITH cells AS (
    SELECT feature AS column_name, feature_value AS x FROM feature_job
    UNION ALL
    SELECT unnest(['customer_id', 'label']), unnest([customer_id, label]) FROM consolidated_features
)
SELECT column_name, if(min(x) = max(x), 0, var_pop(x)) AS variance_value, min(x) = max(x) AS is_constant
FROM cells GROUP BY column_name

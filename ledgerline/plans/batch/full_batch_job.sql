WITH cells AS (
    SELECT 'prep_customer' AS dataset, column_name, x
    FROM prepare_customers UNPIVOT INCLUDE NULLS (x FOR column_name IN (age, income))
    UNION ALL
    SELECT 'prep_transactions', column_name, x
    FROM prepare_transactions UNPIVOT INCLUDE NULLS (x FOR column_name IN (amount, balance))
    UNION ALL
    SELECT 'consolidated', feature, x FROM feature_values WHERE feature != 'gender'
    UNION ALL
    SELECT 'features', feature, feature_value FROM feature_job
    UNION ALL
    SELECT unnest(['consolidated', 'features']), 'label', label FROM consolidated_features
)
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
    avg(x) AS mean_value
FROM cells GROUP BY ALL

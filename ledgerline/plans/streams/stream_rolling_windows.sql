SELECT DISTINCT ON (customer_id, txn_date) customer_id, txn_date, rolling_avg_7d, rolling_avg_30d,
    rolling_spend_7d, rolling_income_30d, rolling_spend_income_ratio
FROM rolling_features WHERE txn_date IS NOT NULL

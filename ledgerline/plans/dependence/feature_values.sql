-- The value x of each of the 30 features for each customer, with the feature's position.
WITH encoded AS (
    SELECT * REPLACE ((gender IS DISTINCT FROM 'M')::INTEGER AS gender) FROM consolidated_features
), listed AS (
    SELECT customer_id, label, list_value(*COLUMNS(* EXCLUDE (customer_id, label))) AS numbers, [
        'gender', 'age', 'income', 'positive_end_balance', 'negative_end_balance',
        'avg_monthly_end_balance', 'std_monthly_end_balance', 'avg_trans_count', 'std_trans_count',
        'avg_income_count', 'std_income_count', 'avg_trans_amount', 'std_trans_amount',
        'avg_total_income', 'std_total_income', 'avg_total_expenses', 'std_total_expenses',
        'income_day', 'avg_overdraft_spent', 'overdraft_spent', 'avg_add_income', 'add_income',
        'living_means', 'income_spent_pct', 'total_offers', 'avg_inter_offer_time_days',
        'declined_outcomes', 'success_outcome', 'avg_amount_offered', 'days_since_last_offer'
    ] AS features
    FROM encoded
)
SELECT customer_id, label, unnest(features) AS feature,
    generate_subscripts(features, 1)::INTEGER AS feature_position, unnest(numbers) AS x
FROM listed

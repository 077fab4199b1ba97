SELECT DISTINCT customer_id, raw.gender, coalesce(median_age, raw.age)::DOUBLE AS age, prepared.income
FROM bank_customers AS raw
JOIN prepare_customers AS prepared USING (customer_id)
LEFT JOIN outlier_bracket_age_stats USING (customer_id)

SELECT DISTINCT customer_id,
    if(income IS NOT NULL, 'stated', coalesce(tier, 'none')) AS income_source,
    coalesce(income, tiered_income) AS income
FROM bank_customers LEFT JOIN credit_statistics USING (customer_id)

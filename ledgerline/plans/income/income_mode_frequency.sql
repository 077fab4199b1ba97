SELECT customer_id, greatest_mode AS mode_amount, mode_count, distinct_amount_count,
    credit_count AS total_count
FROM credit_statistics SEMI JOIN additional_income_customers USING (customer_id)

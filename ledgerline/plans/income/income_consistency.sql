SELECT DISTINCT customer_id, coalesce(credit_count, 1) AS row_count, median_amount, average_amount,
    lowest_mode AS mode_amount, max_amount, round(max_amount - lowest_mode, 2) AS additional_income
FROM bank_customers LEFT JOIN credit_statistics USING (customer_id)
WHERE income IS NULL

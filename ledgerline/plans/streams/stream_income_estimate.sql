SELECT customer_id, lowest_mode AS income, mode_count, credit_count
FROM credit_statistics
WHERE customer_id IN (SELECT customer_id FROM bank_customers WHERE income IS NULL)

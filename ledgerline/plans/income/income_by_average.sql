SELECT customer_id, average_amount AS income
FROM additional_income_customers ANTI JOIN income_by_mode USING (customer_id)

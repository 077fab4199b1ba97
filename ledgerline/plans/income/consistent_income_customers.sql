SELECT customer_id, median_amount AS income FROM income_consistency WHERE additional_income = 0

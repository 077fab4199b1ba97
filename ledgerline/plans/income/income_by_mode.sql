SELECT customer_id, mode_amount AS income
FROM income_mode_frequency WHERE mode_count >= distinct_amount_count

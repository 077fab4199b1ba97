SELECT DISTINCT *, age = 2147483647 AS is_placeholder FROM bank_customers WHERE age >= 100

-- Each customer with a stated income once.
SELECT DISTINCT * FROM bank_customers WHERE income IS NOT NULL

SELECT 'prep_customer' AS dataset, 'income' AS column_name, count(*) AS rows_read,
    count(*) - count(customer_id) AS rows_rejected,
    (SELECT count(*) FROM prepare_customers) AS rows_written,
    count(DISTINCT customer_id) FILTER (income IS NULL) AS faulty_before,
    (SELECT count(*) FROM prepare_customers WHERE income IS NULL) AS faulty_after
FROM bank_customers
UNION ALL
SELECT 'prep_customer', 'age', count(*), count(*) - count(customer_id),
    (SELECT count(*) FROM prepare_customers),
    count(DISTINCT customer_id) FILTER (age >= 100),
    (SELECT count(*) FROM prepare_customers WHERE age >= 100)
FROM bank_customers
UNION ALL
SELECT 'prep_transactions', 'balance', count(*), count(*) - count(customer_id),
    (SELECT count(*) FROM prepare_transactions),
    (SELECT count(*) FROM distinct_bookings WHERE balance IS NULL),
    (SELECT count(*) FROM prepare_transactions WHERE balance IS NULL)
FROM account_transactions

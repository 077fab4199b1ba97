WITH counted AS (
    SELECT 'bank_customers' AS table_name, count(*) AS total_rows,
        count(*) - count(customer_id) AS null_customer_id,
        count(*) - count(DISTINCT t) AS surplus_copy,
        count(*) - count(*) FILTER (gender IN ('M', 'F')) AS unknown_gender,
        count(*) FILTER (age >= 100) AS unrealistic_age,
        count(*) - count(income) AS null_income
    FROM bank_customers AS t
    UNION ALL BY NAME
    SELECT 'loan_offers' AS table_name, count(*) AS total_rows,
        count(*) - count(customer_id) AS null_customer_id,
        count(*) - count(DISTINCT t) AS surplus_copy,
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
            AS unknown_customer,
        count(*) - count(offer_date) AS null_date,
        count(*) - count(amount) AS null_amount,
        count(*) - count(*) FILTER (outcome IN ('TakeUp', 'Declined')) AS other_outcome
    FROM loan_offers AS t
    UNION ALL BY NAME
    SELECT 'account_transactions' AS table_name, count(*) AS total_rows,
        count(*) - count(customer_id) AS null_customer_id,
        count(*) - count(DISTINCT t) AS surplus_copy,
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
            AS unknown_customer,
        count(*) - count(txn_date) AS null_date,
        count(*) - count(amount) AS null_amount,
        count(*) - count(balance) AS null_balance
    FROM account_transactions AS t
)
SELECT table_name, check_name, failing_rows, total_rows
FROM counted UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))

WITH ids AS (
    SELECT 'customer' AS dataset, customer_id FROM bank_customers
    UNION ALL SELECT 'loans', customer_id FROM loan_offers
    UNION ALL SELECT 'transactions', customer_id FROM account_transactions
    UNION ALL SELECT 'prep_customer', customer_id FROM prepare_customers
    UNION ALL SELECT 'prep_transactions', customer_id FROM prepare_transactions
)
SELECT dataset, count(*) AS row_count, count(DISTINCT [customer_id]) AS distinct_ids
FROM ids GROUP BY dataset

-- Every value of the raw tables as text, and as a number, date or string where it is one.
SELECT *, coalesce(whole::VARCHAR, number::DECIMAL(18, 2)::VARCHAR, day::VARCHAR, string) AS value_text
FROM (
    SELECT 'bank_customers' AS table_name,
        unnest(['customer_id', 'gender', 'age', 'income']) AS column_name,
        unnest([customer_id, NULL, age, NULL]) AS whole,
        unnest([NULL, NULL, age, income]) AS number,
        unnest([NULL, gender, NULL, NULL]) AS string
    FROM bank_customers
    UNION ALL BY NAME
    SELECT 'loan_offers' AS table_name,
        unnest(['customer_id', 'offer_date', 'outcome', 'amount']) AS column_name,
        unnest([customer_id, NULL, NULL, NULL]) AS whole,
        unnest([NULL, NULL, NULL, amount]) AS number,
        unnest([NULL, offer_date, NULL, NULL]) AS day,
        unnest([NULL, NULL, outcome, NULL]) AS string
    FROM loan_offers
    UNION ALL BY NAME
    SELECT 'account_transactions' AS table_name,
        unnest(['customer_id', 'txn_date', 'amount', 'balance', 'row_index']) AS column_name,
        unnest([customer_id, NULL, NULL, NULL, row_index]) AS whole,
        unnest([NULL, NULL, amount, balance, NULL]) AS number,
        unnest([NULL, txn_date, NULL, NULL, NULL]) AS day
    FROM account_transactions
)

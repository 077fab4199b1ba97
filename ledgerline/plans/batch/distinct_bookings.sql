-- Each booking of an account once.
SELECT DISTINCT customer_id, row_index, txn_date, amount, balance
FROM account_transactions
WHERE customer_id IS NOT NULL

-- The raw customers after the next extract, with where each came from.
SELECT *, 'kept' AS origin FROM bank_customers ANTI JOIN customer_updates USING (customer_id)
UNION
SELECT *, 'added' FROM customer_updates ANTI JOIN bank_customers USING (customer_id)
UNION
SELECT *, 'replaced' FROM customer_updates SEMI JOIN bank_customers USING (customer_id)

-- A full rebuild, with
-- merged_bookings in place of account_transactions
-- merged_customers in place of bank_customers
SELECT cleaned.*, origin FROM prepare_customers AS cleaned JOIN merged_customers USING (customer_id)

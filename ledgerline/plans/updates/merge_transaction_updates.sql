-- A full rebuild, with
-- merged_bookings in place of account_transactions
SELECT repaired.*, origin
FROM prepare_transactions AS repaired JOIN merged_bookings USING (customer_id, row_index)

SELECT repaired.*, raw.balance IS NULL AND repaired.balance IS NOT NULL AS was_repaired
FROM prepare_transactions AS repaired JOIN distinct_bookings AS raw USING (customer_id, row_index)

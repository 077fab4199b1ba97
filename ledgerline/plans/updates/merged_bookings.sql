-- The raw bookings after the next extract, with where each came from.
WITH arrived AS (SELECT DISTINCT * FROM transaction_updates WHERE customer_id IS NOT NULL)
SELECT *, 'kept' AS origin FROM distinct_bookings ANTI JOIN arrived USING (customer_id, row_index)
UNION ALL BY NAME
SELECT *, 'added' AS origin FROM arrived ANTI JOIN distinct_bookings USING (customer_id, row_index)
UNION ALL BY NAME
SELECT *, 'replaced' AS origin FROM arrived SEMI JOIN distinct_bookings USING (customer_id, row_index)

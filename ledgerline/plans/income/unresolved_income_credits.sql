SELECT customer_id, row_index, txn_date, amount, balance
FROM income_consistency
LEFT JOIN (SELECT * FROM distinct_bookings WHERE amount > 0) USING (customer_id)
WHERE additional_income IS DISTINCT FROM 0

SELECT customer_id, gender, coalesce(COLUMNS(* EXCLUDE (customer_id, gender)), 0)
FROM transaction_summary FULL JOIN offer_features USING (customer_id)

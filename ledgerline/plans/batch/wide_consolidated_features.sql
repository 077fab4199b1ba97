SELECT customer_id, gender, coalesce(COLUMNS(* EXCLUDE (customer_id, gender)), 0)
FROM unfilled_wide_table

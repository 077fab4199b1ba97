SELECT customer_id, gender, coalesce(COLUMNS(* EXCLUDE (customer_id, analysis_level, gender)), 0)
FROM unfilled_summaries WHERE analysis_level = 'MONTH'

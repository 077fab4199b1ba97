-- The wide table before null numbers become 0.
SELECT * FROM (SELECT * EXCLUDE (analysis_level) FROM unfilled_summaries WHERE analysis_level = 'MONTH')
LEFT JOIN rolling_summary USING (customer_id)
FULL JOIN offer_features USING (customer_id)

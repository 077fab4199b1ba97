SELECT * EXCLUDE (analysis_level) RENAME (period AS month_number)
FROM period_measures WHERE analysis_level = 'MONTH'

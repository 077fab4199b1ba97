SELECT * EXCLUDE (analysis_level) RENAME (period AS day_of_month)
FROM period_measures WHERE analysis_level = 'DAY'

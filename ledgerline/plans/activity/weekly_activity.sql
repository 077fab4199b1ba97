SELECT * EXCLUDE (analysis_level) RENAME (period AS week_number)
FROM period_measures WHERE analysis_level = 'WEEK'

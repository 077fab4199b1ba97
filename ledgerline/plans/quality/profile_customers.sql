SELECT * EXCLUDE (table_name, min_date, max_date)
FROM column_profiles WHERE table_name = 'bank_customers'

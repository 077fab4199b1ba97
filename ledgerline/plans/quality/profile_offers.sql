SELECT * EXCLUDE (table_name) FROM column_profiles WHERE table_name = 'loan_offers'

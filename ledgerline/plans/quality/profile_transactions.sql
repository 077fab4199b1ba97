SELECT * EXCLUDE (table_name, min_length, max_length)
FROM column_profiles WHERE table_name = 'account_transactions'

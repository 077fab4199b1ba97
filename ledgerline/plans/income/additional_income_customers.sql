SELECT * FROM income_consistency WHERE additional_income > 0

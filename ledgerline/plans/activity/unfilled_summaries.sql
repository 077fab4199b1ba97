-- The behaviour features at all three levels, before null numbers become 0.
SELECT customer_id, analysis_level, gender, age, income,
    count(*) FILTER (p.end_balance > 0) AS positive_end_balance,
    count(*) FILTER (p.end_balance < 0) AS negative_end_balance,
    avg(p.end_balance) AS avg_monthly_end_balance, stddev(p.end_balance) AS std_monthly_end_balance,
    avg(p.trans_count) AS avg_trans_count, stddev(p.trans_count) AS std_trans_count,
    avg(p.income_count) AS avg_income_count, stddev(p.income_count) AS std_income_count,
    avg(p.avg_trans_amount) AS avg_trans_amount, stddev(p.avg_trans_amount) AS std_trans_amount,
    avg(p.total_income) AS avg_total_income, stddev(p.total_income) AS std_total_income,
    avg(p.total_expenses) AS avg_total_expenses, stddev(p.total_expenses) AS std_total_expenses,
    mode(p.income_day ORDER BY p.income_day) AS income_day,
    avg(p.overdraft_amount) AS avg_overdraft_spent,
    sum(p.overdraft_spent)::BIGINT AS overdraft_spent,
    avg(p.add_income) AS avg_add_income, sum(p.add_income) AS add_income,
    avg(p.living_means) AS living_means, avg(p.income_spent_pct) AS income_spent_pct
FROM period_measures AS p LEFT JOIN prepare_customers USING (customer_id)
GROUP BY customer_id, analysis_level, gender, age, income

-- Account activity per period, at all three levels.
WITH booked AS (
    SELECT *, amount::DECIMAL(18, 2) AS money,
        unnest(['MONTH', 'WEEK', 'DAY']) AS analysis_level,
        unnest([month(txn_date), weekofyear(txn_date), day(txn_date)])::INTEGER AS period
    FROM prepare_transactions FULL JOIN prepare_customers USING (customer_id)
)
SELECT customer_id, analysis_level, period,
    arg_max_null(balance, row_index) AS end_balance,
    count(*) FILTER (amount < 0) AS trans_count,
    count(*) FILTER (amount > 0) AS income_count,
    avg(money) FILTER (amount < 0) AS avg_trans_amount,
    (sum(money) FILTER (amount > 0))::DOUBLE AS total_income,
    (sum(money) FILTER (amount < 0))::DOUBLE AS total_expenses,
    avg(day(txn_date)) FILTER (amount = income) AS income_day,
    count(*) FILTER (amount < 0 AND balance < 0) AS overdraft_spent,
    (sum(money) FILTER (amount < 0 AND balance < 0))::DOUBLE AS overdraft_amount,
    if(total_income > income, total_income - income, 0) AS add_income,
    total_income - total_expenses AS living_means,
    -100 * total_expenses / nullif(income, 0) AS income_spent_pct
FROM booked GROUP BY customer_id, analysis_level, period, income

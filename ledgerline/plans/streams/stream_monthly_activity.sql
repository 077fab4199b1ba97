SELECT customer_id, month(txn_date)::INTEGER AS month_number,
    arg_max_null(balance, row_index) AS end_balance,
    count(*) FILTER (amount < 0) AS trans_count,
    count(*) FILTER (amount > 0) AS income_count,
    avg(amount) FILTER (amount < 0) AS avg_trans_amount,
    round(sum(amount) FILTER (amount > 0), 2) AS total_income,
    round(sum(amount) FILTER (amount < 0), 2) AS total_expenses,
    count(*) FILTER (amount < 0 AND balance < 0) AS overdraft_spent,
    round(sum(amount) FILTER (amount < 0 AND balance < 0), 2) AS overdraft_amount
FROM distinct_bookings GROUP BY ALL

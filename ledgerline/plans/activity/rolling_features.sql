WITH dated AS (
    SELECT *, coalesce(txn_date - DATE '1970-01-01', -1000000000) AS day,
        amount::DECIMAL(18, 2) AS money
    FROM prepare_transactions
)
SELECT customer_id, row_index, txn_date, amount, balance,
    avg(money) OVER d7 AS rolling_avg_7d,
    avg(money) OVER d30 AS rolling_avg_30d,
    avg(money) OVER d90 AS rolling_avg_90d,
    stddev(money * 100) OVER d7 / 100 AS rolling_std_7d,
    stddev(money * 100) OVER d30 / 100 AS rolling_std_30d,
    (sum(if(money < 0, money, 0)) OVER d7)::DOUBLE AS rolling_spend_7d,
    (sum(if(money > 0, money, 0)) OVER d30)::DOUBLE AS rolling_income_30d,
    lag(amount, 1) OVER in_order AS lag_1d,
    lag(amount, 7) OVER in_order AS lag_7d,
    lag(amount, 30) OVER in_order AS lag_30d,
    rolling_spend_7d / nullif(rolling_income_30d, 0) AS rolling_spend_income_ratio,
    round(balance - lag(balance) OVER in_order, 2) AS rolling_balance_change
FROM dated
WINDOW d7 AS (PARTITION BY customer_id ORDER BY day RANGE 6 PRECEDING),
    d30 AS (PARTITION BY customer_id ORDER BY day RANGE 29 PRECEDING),
    d90 AS (PARTITION BY customer_id ORDER BY day RANGE 89 PRECEDING),
    in_order AS (PARTITION BY customer_id ORDER BY day, row_index)

-- A stretch is a known balance with the unknown ones after it; stretch 0 comes before the first.
WITH numbered AS (
    SELECT *, amount::DECIMAL(18, 2) AS money,
        count(balance) OVER (PARTITION BY customer_id ORDER BY row_index) AS stretch,
        arg_min(balance, row_index) OVER (PARTITION BY customer_id) AS first_known
    FROM distinct_bookings
)
SELECT customer_id, row_index, txn_date, amount,
    coalesce(balance, CASE
        WHEN stretch = 0 THEN first_known::DECIMAL(18, 2) - sum(money) OVER backwards
        ELSE (first_value(balance) OVER forwards)::DECIMAL(18, 2)
            + sum(money) OVER forwards - first_value(money) OVER forwards
    END::DOUBLE) AS balance
FROM numbered
WINDOW forwards AS (PARTITION BY customer_id, stretch ORDER BY row_index),
    backwards AS (PARTITION BY customer_id, stretch ORDER BY row_index DESC)

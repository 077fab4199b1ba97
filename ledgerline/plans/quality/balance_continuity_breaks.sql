-- A stretch is a known balance with the unknown ones before it.
WITH numbered AS (
    SELECT *, count(balance) OVER (PARTITION BY customer_id ORDER BY row_index DESC) AS stretch
    FROM distinct_bookings
), stretches AS (
    SELECT customer_id, max(row_index) AS row_index, max(balance) AS balance,
        coalesce(sum(amount), 0) AS moved, count(*) AS rows_spanned,
        count(*) - count(amount) AS null_amounts
    FROM numbered WHERE stretch > 0 GROUP BY customer_id, stretch
)
SELECT customer_id, row_index, balance,
    round(lag(balance) OVER (PARTITION BY customer_id ORDER BY row_index) + moved, 2) AS expected_balance,
    round(balance - expected_balance, 2) AS difference, rows_spanned, null_amounts
FROM stretches QUALIFY difference != 0

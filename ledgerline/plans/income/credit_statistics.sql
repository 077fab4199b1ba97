-- The credits of every account that has any, and the income that the tiered rules make of them.
WITH credits AS (
    SELECT customer_id, amount, count(*) OVER (PARTITION BY customer_id, amount) AS times
    FROM distinct_bookings WHERE amount > 0
), ranked AS (
    SELECT *, max(times) OVER (PARTITION BY customer_id) AS mode_count FROM credits
)
SELECT customer_id, mode_count, count(*) AS credit_count,
    count(DISTINCT amount) AS distinct_amount_count,
    median(amount) AS median_amount, avg(amount) AS average_amount, max(amount) AS max_amount,
    min(amount) FILTER (times = mode_count) AS lowest_mode,
    max(amount) FILTER (times = mode_count) AS greatest_mode,
    CASE
        WHEN lowest_mode = max_amount THEN 'consistent'
        WHEN mode_count >= distinct_amount_count THEN 'mode'
        ELSE 'average'
    END AS tier,
    CASE tier
        WHEN 'consistent' THEN median_amount WHEN 'mode' THEN greatest_mode ELSE average_amount
    END AS tiered_income
FROM ranked GROUP BY customer_id, mode_count

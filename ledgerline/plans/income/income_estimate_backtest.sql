WITH tested AS (
    SELECT DISTINCT * FROM bank_customers JOIN credit_statistics USING (customer_id) WHERE income > 0
), errors AS (
    SELECT income, unnest(['mode', 'median', 'mean', 'tiered']) AS estimator,
        unnest([lowest_mode, median_amount, average_amount, tiered_income]) - income AS miss
    FROM tested
)
SELECT estimator, count(miss) AS customers, count(*) FILTER (abs(miss) < 0.001) AS exact_hits,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    median(100 * abs(miss) / income) AS median_abs_pct_error
FROM (SELECT unnest(['mode', 'median', 'mean', 'tiered']) AS estimator)
LEFT JOIN errors USING (estimator)
GROUP BY estimator

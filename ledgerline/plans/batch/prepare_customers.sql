WITH filled AS (
    SELECT DISTINCT customer_id, gender, age, coalesce(income, lowest_mode) AS income
    FROM bank_customers LEFT JOIN credit_statistics USING (customer_id)
), bracketed AS (
    SELECT *, trunc(income / (nullif(max(income) OVER (PARTITION BY gender), 0) / 30)) AS bracket
    FROM filled
), typical AS (
    SELECT gender, bracket, median(age) AS median_age FROM bracketed WHERE age < 100 GROUP BY ALL
)
SELECT customer_id, gender, if(age >= 100, coalesce(median_age, age), age)::DOUBLE AS age, income
FROM bracketed LEFT JOIN typical USING (gender, bracket)

-- Every age outlier beside the age of each peer, or beside null if there is none.
WITH outliers AS (
    SELECT customer_id, income, coalesce(bin_low, income - 5000) AS income_low,
        coalesce(bin_high, income + 5000) AS income_high, 1e-9 * (income_high - income_low) AS slack
    FROM stated_incomes LEFT JOIN income_bins ON income BETWEEN holds_from AND holds_to
    WHERE age >= 100
)
SELECT outliers.* EXCLUDE (slack), peer.age
FROM outliers
LEFT JOIN (SELECT * FROM stated_incomes WHERE age != 2147483647) AS peer
    ON peer.income >= income_low - slack AND peer.income < income_high - slack

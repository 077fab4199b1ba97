SELECT customer_id, income, income_low, income_high, count(age) AS peers, avg(age) AS mean_age,
    median(age) AS median_age, first(age ORDER BY counted.peers DESC, age) AS mode_age,
    max(counted.peers) AS mode_count
FROM outlier_peers LEFT JOIN outlier_bracket_age_counts AS counted USING (customer_id, age)
GROUP BY customer_id, income, income_low, income_high

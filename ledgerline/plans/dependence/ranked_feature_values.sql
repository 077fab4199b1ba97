-- The 30 features with each value's mean rank.
SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
FROM feature_values WINDOW by_value AS (PARTITION BY feature ORDER BY round(x, 6))

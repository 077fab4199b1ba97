-- Pearson's r and Spearman's rho of the transformed features, with each pair in both orders.
WITH ranked AS (
    SELECT customer_id, feature, feature_position, feature_value AS x,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM feature_job JOIN correlated_feature_pruning USING (feature)
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(feature_value, 6))
)
SELECT a.feature AS feature_1, b.feature AS feature_2,
    a.feature_position AS position_1, b.feature_position AS position_2,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson_r,
    if(stddev(a.mean_rank) * stddev(b.mean_rank) > 0, corr(a.mean_rank, b.mean_rank), NULL) AS rho
FROM ranked AS a JOIN ranked AS b USING (customer_id)
GROUP BY feature_1, feature_2, position_1, position_2

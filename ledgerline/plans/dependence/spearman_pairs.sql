-- The p-value integrates the t density, as a function of asin(rho), by midpoints.
WITH measured AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, count(*) AS n,
        if(stddev(a.mean_rank) * stddev(b.mean_rank) > 0, corr(a.mean_rank, b.mean_rank), NULL) AS rho
    FROM ranked_feature_values AS a
    JOIN ranked_feature_values AS b ON a.customer_id = b.customer_id AND a.feature < b.feature
    GROUP BY feature_1, feature_2
), steps AS (
    SELECT *, asin(round(abs(rho), 14)) AS angle, (unnest(range(40000)) + 0.5) / 40000 AS step
    FROM measured
), tails AS (
    SELECT feature_1, feature_2, rho, n,
        sum((pi() / 2 - angle) * pow(cos(angle + step * (pi() / 2 - angle)), n - 3))
            / sum(pi() / 2 * pow(cos(step * pi() / 2), n - 3)) AS p
    FROM steps GROUP BY ALL
)
SELECT feature_1, feature_2, rho, CASE WHEN n < 3 THEN NULL WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
    coalesce(abs(rho) > 0.8 + 1e-12, false) AS is_strong
FROM tails

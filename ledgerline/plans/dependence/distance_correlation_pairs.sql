-- By the definition, over all pairs of customers, which is feasible for small tables only.
WITH distances AS (
    SELECT feature, a.customer_id AS i, b.customer_id AS j, abs(a.feature_value - b.feature_value) AS d
    FROM feature_job AS a JOIN feature_job AS b USING (feature)
), margins AS (
    SELECT feature, i, avg(d) AS row_mean, avg(avg(d)) OVER (PARTITION BY feature) AS overall
    FROM distances GROUP BY feature, i
), centred AS (
    SELECT m.feature, m.i, list(d - a.row_mean - b.row_mean + a.overall ORDER BY j) AS matrix_row
    FROM distances AS m
    JOIN margins AS a ON a.feature = m.feature AND a.i = m.i
    JOIN margins AS b ON b.feature = m.feature AND b.i = m.j
    GROUP BY m.feature, m.i
), products AS (
    SELECT a.feature AS x, b.feature AS y, sum(list_dot_product(a.matrix_row, b.matrix_row)) AS v
    FROM centred AS a JOIN centred AS b ON a.i = b.i AND a.feature <= b.feature GROUP BY x, y
)
SELECT pair.x AS feature_1, pair.y AS feature_2,
    if(xx.v * yy.v > 0, sqrt(greatest(pair.v, 0) / sqrt(xx.v * yy.v)), 0) AS distance_correlation,
    distance_correlation > 0.5 + 1e-12 AS is_strong
FROM products AS pair
JOIN products AS xx ON xx.x = pair.x AND xx.y = pair.x
JOIN products AS yy ON yy.x = pair.y AND yy.y = pair.y
WHERE pair.x < pair.y

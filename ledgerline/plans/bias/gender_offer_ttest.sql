-- The p-value integrates the t density, as a function of atan(t / sqrt(freedom)), by midpoints.
WITH deviations AS (
    SELECT gender, avg_amount_offered AS x, x - avg(x) OVER (PARTITION BY gender) AS deviation
    FROM consolidated_features WHERE gender IN ('F', 'M')
), tested AS (
    SELECT count(*) FILTER (gender = 'F') AS n_female, count(*) FILTER (gender = 'M') AS n_male,
        count(*) - 2 AS degrees_of_freedom,
        avg(x) FILTER (gender = 'F') AS mean_female, avg(x) FILTER (gender = 'M') AS mean_male,
        (mean_female - mean_male) / sqrt(
            nullif(sum(deviation * deviation), 0) / greatest(degrees_of_freedom, 1)
            * (1 / n_female + 1 / n_male)
        ) AS t_statistic
    FROM deviations
), steps AS (
    SELECT degrees_of_freedom - 1 AS power, (unnest(range(200000)) + 0.5) / 200000 AS step,
        atan(abs(t_statistic) / sqrt(greatest(degrees_of_freedom, 1))) AS angle
    FROM tested
), tail AS (
    SELECT sum((pi() / 2 - angle) * pow(cos(angle + step * (pi() / 2 - angle)), power))
        / sum(pi() / 2 * pow(cos(step * pi() / 2), power)) AS p
    FROM steps
)
SELECT *, (SELECT if(p < 1e-12, 0, p) FROM tail) AS p_value FROM tested

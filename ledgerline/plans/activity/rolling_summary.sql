-- Each line makes one statistic of all twelve series; \0 stands for the series' name.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_date NULLS FIRST, row_index) AS place
    FROM rolling_features
)
SELECT customer_id,
    avg(COLUMNS('(rolling|lag)_.*')) AS "mean_\0",
    stddev(COLUMNS('(rolling|lag)_.*')) AS "std_\0",
    min(COLUMNS('(rolling|lag)_.*')) AS "min_\0",
    max(COLUMNS('(rolling|lag)_.*')) AS "max_\0",
    quantile_disc(COLUMNS('(rolling|lag)_.*'), 0.5) AS "median_\0",
    arg_max(COLUMNS('(rolling|lag)_.*'), place) AS "last_\0",
    arg_max(COLUMNS('(rolling|lag)_.*'), place) - arg_min(COLUMNS('(rolling|lag)_.*'), place) AS "trend_\0",
    if(
        abs(avg(COLUMNS('(rolling|lag)_.*'))) > 1e-12 * max(abs(COLUMNS('(rolling|lag)_.*'))),
        stddev(COLUMNS('(rolling|lag)_.*')) / avg(COLUMNS('(rolling|lag)_.*')),
        NULL
    ) AS "cv_\0"
FROM placed GROUP BY customer_id

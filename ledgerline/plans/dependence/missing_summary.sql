WITH counted AS (
    SELECT count(*) AS customers, count(*) FILTER (gender IN ('M', 'F')) AS gender,
        count(COLUMNS(* EXCLUDE (gender)))
    FROM unfilled_wide_table
)
SELECT column_name, if(column_name = 'gender', customers - present, 0) AS missing_count,
    100 * missing_count / customers AS missing_pct,
    customers - present - missing_count AS zero_filled_count,
    100 * zero_filled_count / customers AS zero_filled_pct
FROM counted UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (customers))))

WITH flags AS (
    SELECT customer_id, (gender IN ('M', 'F')) IS NOT TRUE AS gender,
        COLUMNS(* EXCLUDE (customer_id, gender)) IS NULL
    FROM unfilled_wide_table
), patterns AS (
    SELECT coalesce(string_agg(name, ', ' ORDER BY name) FILTER (is_missing), '') AS missing_columns,
        (count(*) FILTER (is_missing))::INTEGER AS missing_count
    FROM flags UNPIVOT (is_missing FOR name IN (COLUMNS(* EXCLUDE (customer_id))))
    GROUP BY customer_id
)
SELECT *, count(*) AS customers FROM patterns GROUP BY missing_columns, missing_count

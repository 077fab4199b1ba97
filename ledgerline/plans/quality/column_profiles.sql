-- Every statistic of every raw column.
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value_text) AS null_count,
    count(DISTINCT value_text) AS distinct_count,
    if(is_measure, count(*) FILTER (number = 0), NULL) AS zero_count,
    if(is_measure, count(*) FILTER (number < 0), NULL) AS negative_count,
    min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, stddev(number) AS std_value,
    quantile_cont(number, 0.05) AS p05, quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, quantile_cont(number, 0.95) AS p95,
    min(day) AS min_date, max(day) AS max_date,
    min(length(string))::INTEGER AS min_length, max(length(string))::INTEGER AS max_length
FROM (SELECT *, column_name IN ('age', 'income', 'amount', 'balance') AS is_measure FROM raw_cells)
GROUP BY table_name, column_name, is_measure

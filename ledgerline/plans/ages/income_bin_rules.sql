SELECT count(*) AS value_count, max(income) - min(income) AS value_range,
    quantile_cont(income, 0.75) - quantile_cont(income, 0.25) AS iqr,
    stddev(income) AS std_value,
    3.49 * std_value / cbrt(value_count) AS scott_width,
    2 * iqr / cbrt(value_count) AS fd_width,
    coalesce(ceil(log2(nullif(value_count, 0)) + 1), 0)::BIGINT AS sturges_bins,
    ceil(sqrt(value_count))::BIGINT AS sqrt_bins,
    coalesce(ceil(value_range / nullif(scott_width, 0) - 1e-9), 0)::BIGINT AS scott_bins,
    coalesce(ceil(value_range / nullif(fd_width, 0) - 1e-9), 0)::BIGINT AS fd_bins,
    CASE WHEN fd_bins > 0 THEN fd_bins WHEN sturges_bins > 0 THEN sturges_bins ELSE 30 END AS chosen_bins
FROM stated_incomes WHERE gender = 'F'

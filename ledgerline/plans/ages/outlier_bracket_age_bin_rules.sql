SELECT customer_id, count(*) AS value_count, max(age) - min(age)::DOUBLE AS value_range,
    quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS iqr,
    stddev(age) AS std_value,
    3.49 * std_value / cbrt(value_count) AS scott_width,
    2 * iqr / cbrt(value_count) AS fd_width,
    ceil(log2(value_count) + 1)::BIGINT AS sturges_bins,
    ceil(sqrt(value_count))::BIGINT AS sqrt_bins,
    coalesce(ceil(value_range / nullif(scott_width, 0) - 1e-9), 0)::BIGINT AS scott_bins,
    coalesce(ceil(value_range / nullif(fd_width, 0) - 1e-9), 0)::BIGINT AS fd_bins,
    if(fd_bins > 0, fd_bins, sturges_bins) AS chosen_bins
FROM outlier_peers WHERE age IS NOT NULL GROUP BY customer_id

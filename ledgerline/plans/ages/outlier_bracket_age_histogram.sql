WITH spread AS (
    SELECT customer_id, min(age)::DOUBLE AS low, max(age) - low AS span,
        2 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) / cbrt(count(*)) AS fd_width,
        coalesce(ceil(span / nullif(fd_width, 0) - 1e-9), ceil(log2(count(*)) + 1))::BIGINT AS chosen_bins,
        span / chosen_bins AS width
    FROM outlier_peers WHERE age IS NOT NULL GROUP BY customer_id
), binned AS (
    SELECT *, if(span = 0, 0, least(floor((age - low) / width + 1e-9), chosen_bins - 1))::BIGINT AS bin_number
    FROM outlier_peers JOIN spread USING (customer_id)
)
SELECT customer_id, bin_number, low + bin_number * width AS bin_low,
    low + (bin_number + 1) * width AS bin_high, chosen_bins, count(*) AS peers
FROM binned GROUP BY ALL

WITH spread AS (
    SELECT feature, min(x) AS low, max(x) - low AS span,
        2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / cbrt(count(*)) AS fd_width,
        coalesce(ceil(span / nullif(fd_width, 0) - 1e-9), ceil(log2(count(*)) + 1))::BIGINT AS chosen_bins,
        span / chosen_bins AS width
    FROM feature_values SEMI JOIN chosen_transforms USING (feature) GROUP BY feature
), binned AS (
    SELECT *, if(span = 0, 0, least(floor((x - low) / width + 1e-9), chosen_bins - 1))::BIGINT AS bin_number
    FROM feature_values JOIN spread USING (feature)
)
SELECT feature, bin_number, low + bin_number * width AS bin_low,
    low + (bin_number + 1) * width AS bin_high, chosen_bins, count(*) AS customers
FROM binned GROUP BY ALL

-- Every bin of the women's income histogram, empty or not, and the incomes that it holds.
WITH span AS (
    SELECT min(income) AS low, max(income) AS high,
        if(low = high, 1, (SELECT chosen_bins FROM income_bin_rules)) AS bins
    FROM stated_incomes WHERE gender = 'F'
), numbered AS (
    SELECT *, (high - low) / bins AS width, unnest(range(bins)) AS bin_number FROM span
)
SELECT bin_number, low + bin_number * width AS bin_low, low + (bin_number + 1) * width AS bin_high,
    bin_low - 1e-9 * width AS holds_from,
    if(bin_number = bins - 1, high, bin_high - 1e-9 * width) AS holds_to
FROM numbered

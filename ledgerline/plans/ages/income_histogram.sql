SELECT bin_number, bin_low, bin_high, count(*) FILTER (gender = 'F') AS customers,
    count(*) FILTER (age >= 100) > 0 AS has_outlier
FROM income_bins JOIN stated_incomes ON income BETWEEN holds_from AND holds_to
GROUP BY bin_number, bin_low, bin_high HAVING customers > 0

WITH spanned AS (
    SELECT table_name, column_name, number, min(number) OVER whole_column AS low,
        (max(number) OVER whole_column - low) / 50 AS width
    FROM raw_cells WHERE number IS NOT NULL
    WINDOW whole_column AS (PARTITION BY table_name, column_name)
), binned AS (
    SELECT *, if(width = 0, 0, least(floor((number - low) / width + 1e-9), 49))::BIGINT AS bin_number
    FROM spanned
)
SELECT table_name, column_name, bin_number, low + bin_number * width AS bin_low,
    low + (bin_number + 1) * width AS bin_high, count(*) AS value_count
FROM binned GROUP BY ALL

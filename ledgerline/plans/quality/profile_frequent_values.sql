WITH counted AS (
    SELECT table_name, column_name, value_text, count(*) AS occurrences,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM raw_cells WHERE column_name != 'row_index'
    GROUP BY table_name, column_name, value_text
)
SELECT table_name, column_name,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY occurrences DESC, value_text
    )::INTEGER AS value_rank,
    value_text, occurrences, share
FROM counted WHERE value_text IS NOT NULL QUALIFY value_rank <= 10

WITH most_common AS (
    SELECT table_name, column_name, value AS top_value, count(*) AS copies
    FROM cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name, count(_seq) AS total_rows, count(_seq) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
    min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
    top_value, coalesce(copies, 0) AS top_rows
FROM source_columns LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN most_common USING (table_name, column_name)
GROUP BY ALL

WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS copies,
        (sum(count(*)) OVER own_column)::BIGINT AS filled_rows, count(*) OVER own_column AS distinct_values
    FROM cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
    WINDOW own_column AS (PARTITION BY table_name, column_name)
)
SELECT child.table_name, child.column_name, parent.table_name AS parent_table, parent.column_name AS parent_column,
    child.filled_rows, sum(child.copies)::BIGINT AS matched_rows, count(*) AS matched_values,
    matched_rows / child.filled_rows AS coverage
FROM counted child JOIN counted parent USING (value)
WHERE (child.table_name, child.column_name) != (parent.table_name, parent.column_name)
    AND parent.distinct_values >= 0.9 * parent.filled_rows
GROUP BY 1, 2, 3, 4, 5 HAVING matched_rows >= 0.9 * child.filled_rows

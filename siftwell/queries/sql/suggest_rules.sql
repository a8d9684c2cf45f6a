WITH training AS (FROM cells WHERE _loaded_at < '2025-04-01'),
tolerances AS (
    SELECT table_name, column_name, count(value) AS filled,
        (100 * count(*) FILTER (value IS NULL) + count(*) - 1) // count(*) AS tolerance
    FROM training GROUP BY ALL
),
domains AS (
    SELECT table_name, column_name, list(value ORDER BY value) AS allowed_values
    FROM (SELECT table_name, column_name, value, count(*) AS copies FROM training WHERE value IS NOT NULL GROUP BY ALL)
    JOIN tolerances USING (table_name, column_name)
    WHERE 50 * copies >= filled GROUP BY table_name, column_name, filled HAVING 20 * sum(copies) >= 19 * filled
)
SELECT table_name, column_name, coalesce(tolerance, 0)::INTEGER AS null_tolerance_pct, allowed_values,
    count(_seq) AS test_rows, count(_seq) - count(value) AS test_nulls,
    count(value) FILTER (NOT list_contains(allowed_values, value)) AS test_outside,
    test_outside = 0 AND 100 * test_nulls <= null_tolerance_pct * test_rows AS holds
FROM source_columns LEFT JOIN tolerances USING (table_name, column_name)
LEFT JOIN domains USING (table_name, column_name)
LEFT JOIN (FROM cells WHERE _loaded_at >= '2025-04-01') USING (table_name, column_name)
GROUP BY table_name, column_name, tolerance, allowed_values

SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows, count(copies) AS distinct_rows,
    coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS failed_rows, coalesce(max(copies), 0) AS most_copies,
    failed_rows = 0 AS passed
FROM shop_tables
LEFT JOIN (SELECT table_name, count(*) AS copies FROM raw_rows GROUP BY table_name, fields) USING (table_name)
GROUP BY table_name

SELECT table_name, raw_counts.row_count AS raw_rows, count(_seq) AS valid_rows,
    count(DISTINCT business_key) AS deduped_rows, curated_counts.row_count AS curated_rows,
    raw_counts.row_count - curated_counts.row_count AS dropped_rows
FROM raw_counts JOIN curated_counts USING (table_name) LEFT JOIN valid_rows USING (table_name)
GROUP BY ALL

SELECT table_name, row_count AS curated_rows, metric_value AS raw_rows, metric_value - row_count AS dropped_rows,
    round(1000 * dropped_rows / nullif(metric_value, 0)) / 10 AS dropped_pct
FROM curated_counts LEFT JOIN (
    FROM listed_points WHERE dataset = 'raw' AND metric_name = 'row_count'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY captured_at DESC, metric_value DESC) = 1
) USING (table_name)

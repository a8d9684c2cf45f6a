SELECT run_id, table_name, dataset, started_at, max(metric_value) AS row_count,
    lag(run_id) OVER in_order AS previous_run_id, lag(max(metric_value)) OVER in_order AS previous_count,
    row_count / nullif(previous_count, 0) - 1 AS change_ratio
FROM listed_points WHERE metric_name = 'row_count' GROUP BY run_id, table_name, dataset, started_at
WINDOW in_order AS (PARTITION BY dataset, table_name ORDER BY started_at, run_id)
QUALIFY abs(row_count - previous_count) > abs(previous_count) / 4

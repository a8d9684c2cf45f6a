SELECT table_name, captured_at, metric_value AS row_count, dataset, run_id
FROM listed_points WHERE metric_name = 'row_count'

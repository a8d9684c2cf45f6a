SELECT * EXCLUDE (dataset, started_at) FROM listed_points WHERE metric_name = 'daily_transaction_count'
QUALIFY row_number() OVER (
    PARTITION BY dataset, table_name, captured_at ORDER BY started_at DESC, run_id DESC, metric_value DESC) = 1
UNION
SELECT * EXCLUDE (dataset, started_at) FROM listed_points
WHERE metric_name != 'daily_transaction_count' AND captured_at >= '2025-03-04'

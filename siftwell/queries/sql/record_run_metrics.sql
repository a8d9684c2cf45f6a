SELECT dataset, table_name, unnest(['row_count', 'check_failure_rate']) AS metric_name, clock AS captured_at,
    unnest([max(total_rows), count(*) FILTER (NOT passed) / count(*)]) AS metric_value
FROM run_results JOIN clocks USING (dataset) GROUP BY dataset, table_name, clock
UNION ALL
SELECT dataset, 'transactions', 'daily_transaction_count', event_day, row_count FROM daily_series

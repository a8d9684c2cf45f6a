SELECT table_name, unnest(['row_count', 'check_failure_rate']) AS metric_name,
    unnest([max(total_rows), count(*) FILTER (NOT passed) / count(*)]) AS metric_value
FROM raw_results GROUP BY table_name

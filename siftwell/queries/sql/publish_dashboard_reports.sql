SELECT 'curated_row_counts' AS report, count(*) AS row_count, sum(row_count)::BIGINT AS curated_rows FROM curated_counts
UNION ALL SELECT 'run_history', count(*), NULL FROM validation_runs
UNION ALL SELECT 'latest_runs', count(*), NULL FROM newest_runs
UNION ALL SELECT 'check_results_latest', count(*), NULL FROM newest_results
UNION ALL SELECT 'metrics_timeseries', count(*), NULL FROM listed_points
UNION ALL SELECT 'anomalies_recent', count(*), NULL FROM anomalies JOIN validation_runs USING (run_id)

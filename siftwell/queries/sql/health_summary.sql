SELECT coalesce((SELECT upper(status) FROM newest_runs WHERE dataset = 'raw'), 'N/A') AS raw_status,
    coalesce((SELECT upper(status) FROM newest_runs WHERE dataset = 'curated'), 'N/A') AS curated_status,
    count(*) FILTER (passed) AS passed_checks, count(*) FILTER (NOT passed) AS failed_checks, count(*) AS total_checks,
    (SELECT count(*) FROM anomalies JOIN validation_runs USING (run_id)) AS anomaly_count
FROM newest_results

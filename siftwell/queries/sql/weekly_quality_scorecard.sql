WITH weeks AS (
    SELECT dataset, dimension, date_trunc('week', started_at)::DATE AS week_start, count(DISTINCT run_id) AS run_count,
        count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks,
        count(*) FILTER (NOT passed AND severity IN ('critical', 'high')) AS blocking_failures,
        count(*) FILTER (passed) / count(*) AS pass_rate
    FROM check_results JOIN validation_runs USING (run_id) WHERE status != 'running' GROUP BY ALL
)
SELECT weeks.*, previous_pass_rate
FROM weeks LEFT JOIN (
    SELECT dataset, dimension, week_start + 7 AS week_start, pass_rate AS previous_pass_rate FROM weeks
) USING (dataset, dimension, week_start)

WITH evidence AS (
    SELECT run_id, count(DISTINCT (table_name, column_name, check_name)) AS checks,
        CASE WHEN bool_or(NOT passed AND severity IN ('critical', 'high')) THEN 'failed'
            WHEN bool_and(passed) THEN 'passed' ELSE 'warning' END AS verdict
    FROM check_results GROUP BY run_id
)
SELECT run_id, dataset, started_at, if(changed, TIMESTAMP '2025-04-28', finished_at) AS finished_at,
    CASE WHEN NOT changed THEN status
        WHEN checks >= if(dataset = 'raw', 34, 3) THEN verdict ELSE 'aborted' END AS status,
    changed
FROM (SELECT *, status = 'running' AND started_at < TIMESTAMP '2025-04-27' AS changed FROM validation_runs)
LEFT JOIN evidence USING (run_id)

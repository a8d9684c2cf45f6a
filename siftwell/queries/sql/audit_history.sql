WITH copies AS (
    SELECT run_id, 'check_results' AS history_table, n
    FROM (SELECT * EXCLUDE (id), count(*) AS n FROM check_results GROUP BY ALL)
    UNION ALL
    SELECT run_id, 'metrics_timeseries', n FROM (SELECT *, count(*) AS n FROM metrics_timeseries GROUP BY ALL)
    UNION ALL
    SELECT run_id, 'anomalies', n FROM (SELECT * EXCLUDE (id), count(*) AS n FROM anomalies GROUP BY ALL)
),
closed AS (FROM validation_runs WHERE status != 'running')
SELECT run_id, history_table, 'unlisted' AS finding, sum(n)::BIGINT AS row_count
FROM copies ANTI JOIN validation_runs USING (run_id) GROUP BY ALL
UNION ALL
SELECT run_id, history_table, 'repeated', sum(n - 1)::BIGINT FROM copies WHERE n > 1 GROUP BY ALL
UNION ALL
SELECT run_id, history_table, 'missing', 0
FROM (SELECT run_id, unnest(['check_results', 'metrics_timeseries']) AS history_table FROM closed)
    ANTI JOIN copies USING (run_id, history_table)
UNION ALL
SELECT run_id, 'validation_runs', 'wrong_status', 1 FROM closed JOIN check_results USING (run_id)
GROUP BY run_id, status
HAVING status != CASE WHEN bool_or(NOT passed AND severity IN ('critical', 'high')) THEN 'failed'
                      WHEN bool_or(NOT passed) THEN 'warning' ELSE 'passed' END

WITH verdicts AS (
    SELECT dataset, table_name, column_name, check_name, started_at, run_id, bool_and(passed) AS passed
    FROM check_results JOIN validation_runs USING (run_id) GROUP BY ALL
),
numbered AS (
    SELECT *, lead(started_at) OVER in_order AS next_started_at, row_number() OVER in_order - row_number() OVER (
        PARTITION BY dataset, table_name, column_name, check_name, passed ORDER BY started_at, run_id) AS stretch
    FROM verdicts
    WINDOW in_order AS (PARTITION BY dataset, table_name, column_name, check_name ORDER BY started_at, run_id)
)
SELECT dataset, table_name, column_name, check_name, first(run_id ORDER BY started_at, run_id) AS first_run_id,
    min(started_at) AS opened_at, max(started_at) AS last_failed_at, count(*) AS failing_runs,
    last(next_started_at ORDER BY started_at, run_id) AS resolved_at
FROM numbered WHERE NOT passed GROUP BY dataset, table_name, column_name, check_name, stretch

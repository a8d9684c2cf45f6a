WITH per_run AS (
    SELECT dataset, captured_at, started_at, run_id, max(metric_value) AS n,
        lag(max(metric_value)) OVER (PARTITION BY dataset, captured_at ORDER BY started_at, run_id) AS previous
    FROM listed_points WHERE metric_name = 'daily_transaction_count' GROUP BY dataset, captured_at, started_at, run_id
)
SELECT dataset, captured_at, count(*) AS run_count, count(*) FILTER (n != previous) AS restatements,
    first(n ORDER BY started_at, run_id) AS first_count, last(n ORDER BY started_at, run_id) AS latest_count,
    min(n) AS min_count, max(n) AS max_count
FROM per_run GROUP BY ALL HAVING min(n) != max(n)

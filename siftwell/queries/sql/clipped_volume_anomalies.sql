WITH RECURSIVE passes AS (
    SELECT 1 AS pass_no, event_day, row_count, mean, deviation FROM raw_days
    UNION ALL
    SELECT pass_no + 1, event_day, row_count, avg(row_count) OVER (), stddev_pop(row_count) OVER ()
    FROM (
        SELECT *, abs(row_count - mean) > 3 * deviation + 1e-9 AS removed FROM passes
        QUALIFY bool_or(removed) OVER () AND NOT removed
    )
)
SELECT event_day, row_count, if(abs(row_count - mean) > 3 * deviation + 1e-9, pass_no, NULL) AS removed_in,
    mean AS baseline_mean, deviation AS baseline_sd
FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY event_day)

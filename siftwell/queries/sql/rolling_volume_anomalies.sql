WITH calendar AS (SELECT DISTINCT event_day + unnest(range(29))::INTEGER AS event_day FROM raw_days),
baselines AS (
    SELECT calendar.event_day, count(*)::INTEGER AS baseline_days, avg(row_count) AS baseline_mean,
        stddev_pop(row_count) AS baseline_sd
    FROM calendar JOIN raw_days ON calendar.event_day - raw_days.event_day BETWEEN 1 AND 28
    GROUP BY ALL HAVING count(*) >= 14
)
SELECT event_day, coalesce(row_count, 0) AS row_count, baseline_days, baseline_mean, baseline_sd,
    abs(coalesce(row_count, 0) - baseline_mean) > 3 * baseline_sd + 1e-9 AS is_anomaly
FROM baselines LEFT JOIN raw_days USING (event_day)
WHERE event_day <= (SELECT max(event_day) FROM raw_days)

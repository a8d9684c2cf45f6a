WITH feeds AS (
    SELECT event_type, count(*) AS total_rows, count(*) FILTER (copies > 1) AS duplicate_rows, max(ts) AS latest_ts,
        coalesce(latest_ts >= TIMESTAMP '2024-01-30', false) AS fresh
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM events) GROUP BY event_type
),
hours AS (
    SELECT event_type AS feed, count(*) AS n, avg(count(*)) OVER (PARTITION BY event_type) AS mean,
        stddev_pop(count(*)) OVER (PARTITION BY event_type) AS deviation
    FROM events WHERE ts IS NOT NULL GROUP BY event_type, date_trunc('hour', ts)
)
SELECT feeds.*, count(n) AS series_hours, max(mean) AS series_mean, max(deviation) AS series_sd,
    count(*) FILTER (abs(n - mean) > 3 * deviation + 1e-9) AS anomalous_hours
FROM feeds LEFT JOIN hours ON event_type IS NOT DISTINCT FROM feed GROUP BY ALL

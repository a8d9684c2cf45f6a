SELECT product_id, event_day, count(*) AS row_count, count(*) OVER series AS series_days,
    avg(count(*)) OVER series AS series_mean, stddev_pop(count(*)) OVER series AS series_sd,
    (row_count - series_mean) / nullif(series_sd, 0) AS z_score
FROM typed_transactions WHERE product_id IS NOT NULL AND event_day IS NOT NULL GROUP BY product_id, event_day
WINDOW series AS (PARTITION BY product_id)
QUALIFY abs(z_score) > 3 + 1e-9 AND abs(row_count - series_mean) >= 5

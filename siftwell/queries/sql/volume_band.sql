SELECT captured_at, metric_value,
    avg(metric_value) OVER () - 3 * stddev_pop(metric_value) OVER () AS expected_low,
    avg(metric_value) OVER () + 3 * stddev_pop(metric_value) OVER () AS expected_high
FROM stored_series

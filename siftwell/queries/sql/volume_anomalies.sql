SELECT dataset, event_day::TIMESTAMP AS observed_at,
    (SELECT coalesce(max(id), 0) FROM anomalies) + row_number() OVER (ORDER BY dataset != 'raw', event_day) AS id,
    row_count::DOUBLE AS observed_value, mean - 3 * deviation AS expected_low, mean + 3 * deviation AS expected_high,
    (row_count - mean) / deviation AS z_score
FROM daily_series WHERE is_anomaly

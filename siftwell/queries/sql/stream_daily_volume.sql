SELECT event_day, row_count, mean - 3 * deviation AS expected_low, mean + 3 * deviation AS expected_high, is_anomaly
FROM raw_days

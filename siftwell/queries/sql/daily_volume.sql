SELECT event_day, row_count FROM raw_days

SELECT * FROM raw_results WHERE check_name = 'field_uniqueness'

SELECT * FROM raw_results WHERE check_name = 'null_rate'

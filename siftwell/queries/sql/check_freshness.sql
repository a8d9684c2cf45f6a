SELECT * FROM raw_results WHERE check_name = 'max_staleness_days'

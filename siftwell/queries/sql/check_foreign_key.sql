SELECT * FROM raw_results WHERE check_name = 'referential_integrity'

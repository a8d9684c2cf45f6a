SELECT * FROM raw_results WHERE check_name = 'not_nullable'

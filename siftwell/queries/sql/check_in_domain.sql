SELECT * FROM raw_results WHERE ends_with(check_name, '_isin')

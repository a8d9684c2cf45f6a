SELECT * FROM raw_results WHERE check_name = 'validity_price_castable'

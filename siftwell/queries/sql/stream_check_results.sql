SELECT * FROM raw_results WHERE rule_no BETWEEN 16 AND 31

SELECT status, checks, failed_checks FROM run_statuses WHERE dataset = 'raw'

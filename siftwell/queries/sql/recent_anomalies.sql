SELECT anomalies.*, dataset FROM anomalies JOIN validation_runs USING (run_id)

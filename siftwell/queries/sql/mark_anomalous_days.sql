SELECT captured_at, metric_value FROM stored_series
WHERE EXISTS (
    FROM anomalies JOIN validation_runs USING (run_id)
    WHERE metric_name = 'daily_transaction_count' AND observed_value = metric_value
        AND (observed_at IS NULL OR observed_at = captured_at)
)

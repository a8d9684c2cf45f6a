"""Names and schemas of the four run history tables."""

RUNS = "validation_runs"
RESULTS = "check_results"
METRICS = "metrics_timeseries"
ANOMALIES = "anomalies"

# Result schema shared by all check types.
RESULT_FIELDS = (
    "table_name string, column_name string, dimension string, check_name string, passed boolean, total_rows bigint, "
    "failed_rows bigint, failure_rate double, threshold double, severity string, message string"
)

SCHEMAS = {
    RUNS: "run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, dataset string, status string",
    RESULTS: f"id bigint, run_id string, {RESULT_FIELDS}",
    METRICS: "run_id string, table_name string, metric_name string, metric_value double, captured_at timestamp_ntz",
    ANOMALIES: (
        "id bigint, run_id string, table_name string, metric_name string, observed_value double, "
        "expected_low double, expected_high double, z_score double, detected_at timestamp_ntz, "
        "observed_at timestamp_ntz"
    ),
}

# Dataset names used to log runs on the raw and curated layers.
RAW = "raw"
CURATED = "curated"

# Metrics stored for every validated table.
ROW_COUNT = "row_count"
CHECK_FAILURE_RATE = "check_failure_rate"

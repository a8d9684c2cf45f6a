"""Tests for validation run history and end-to-end jobs."""

from datetime import date, datetime

import pytest

from siftwell import Warehouse, history
from siftwell.operators.checks import validate
from siftwell.operators.row_rules import MissingColumnError
from siftwell.plans import maintenance
from siftwell.plans.validation import (
    Run,
    aggregate_daily_counts,
    log_anomalies,
    validate_raw,
)
from siftwell.queries import runs
from siftwell.session import materialize
from siftwell.shop import SHOP
from siftwell.sources.tables import RawLayer
from tests.builders import make_df, raw_layer
from tests.comparison import assert_rows_equal, query_layer_rows, collect_rows

STORED_RESULTS_SQL = """
    SELECT (SELECT max(id) FROM check_results) + row_number() OVER (ORDER BY rule_no),
        run_results.* EXCLUDE (dataset, rule_no), status
    FROM run_results JOIN run_statuses USING (dataset) WHERE dataset = '{}'"""


def count_layer_rows(data_dir):
    """Return the metric point, anomaly and transaction counts for each layer."""
    counts_sql = """
        SELECT dataset, if(dataset = 'raw', 6, 2) + count(*), count(*) FILTER (is_anomaly),
            (SELECT count(*) FROM layer_transactions t WHERE t.dataset = daily_series.dataset)
        FROM daily_series GROUP BY dataset"""
    return {
        dataset: tuple(counts)
        for dataset, *counts in query_layer_rows(data_dir, counts_sql)
    }


@pytest.mark.parametrize(
    ("dataset", "query"),
    [("raw", runs.validate_raw_layer), ("curated", runs.validate_curated_layer)],
)
def test_run_stores_results_under_single_new_run_id(
    spark, awkward_data, dataset, query
):
    stored_rows = collect_rows(query(spark, awkward_data))
    assert_rows_equal(
        [(row[0], *row[2:]) for row in stored_rows],
        query_layer_rows(awkward_data, STORED_RESULTS_SQL.format(dataset)),
    )
    (run_id,) = {row[1] for row in stored_rows}
    assert not query_layer_rows(
        awkward_data, f"FROM validation_runs WHERE run_id = '{run_id}'"
    )


def test_recurring_job_appends_to_run_history(spark, awkward_data):
    layer_counts = count_layer_rows(awkward_data)
    ((last_id,),) = query_layer_rows(awkward_data, "SELECT max(id) FROM check_results")
    id_ranges = {
        "raw": (last_id + 1, last_id + 34),
        "curated": (last_id + 35, last_id + 37),
    }
    outcomes = query_layer_rows(
        awkward_data, "FROM clocks JOIN run_statuses USING (dataset)"
    )
    expected = [
        (*outcome, *id_ranges[outcome[0]], *layer_counts[outcome[0]])
        for outcome in outcomes
    ]
    assert_rows_equal(
        runs.validate_curate_revalidate(spark, awkward_data).drop("run_id"), expected
    )


def test_end_to_end_job_validates_ingested_csv_data(spark, awkward_data, landed_export):
    expected_sql = """
        SELECT rule_no + if(dataset = 'raw', 0, 3), run_results.* EXCLUDE (rule_no), status
        FROM run_results JOIN run_statuses USING (dataset)"""
    assert_rows_equal(
        runs.csv_to_curated_run(spark, awkward_data),
        query_layer_rows(landed_export, expected_sql),
    )


def test_bootstrap_populates_warehouse_only_once(spark, awkward_data, landed_export):
    counts_sql = "SELECT 'raw_' || #1, #2 FROM raw_counts UNION ALL SELECT 'curated_' || #1, #2 FROM curated_counts"
    metric_count, anomaly_count, _ = map(
        sum, zip(*count_layer_rows(landed_export).values())
    )
    expected = dict(query_layer_rows(landed_export, counts_sql)) | dict(
        zip(history.SCHEMAS, (2, 37, metric_count, anomaly_count))
    )
    assert_rows_equal(
        runs.bootstrap_empty_warehouse(spark, awkward_data),
        [(name, n, n) for name, n in expected.items()],
    )


def test_interrupted_runs_leave_consistent_history(spark, awkward_data):
    layer_counts = count_layer_rows(awkward_data)
    assert_rows_equal(
        runs.restart_after_stop(spark, awkward_data).drop("run_id"),
        [
            (
                datetime(2025, 4, 29, 0),
                "raw",
                "running",
                False,
                1,
                34,
                0,
                0,
                layer_counts["raw"][2],
            ),
            (
                datetime(2025, 4, 29, 1),
                "raw",
                "failed",
                True,
                35,
                34,
                *layer_counts["raw"],
            ),
            (
                datetime(2025, 4, 29, 2),
                "raw",
                "failed",
                True,
                69,
                34,
                *layer_counts["raw"],
            ),
            (
                datetime(2025, 4, 29, 2, 5),
                "curated",
                "passed",
                True,
                103,
                3,
                *layer_counts["curated"],
            ),
        ],
    )


def test_anomaly_is_logged_without_failing_run(spark, warehouse):
    days = [*range(1, 12), *[12] * 40]
    transactions = [
        {"transaction_id": f"T{n}", "transaction_ts": f"2025-03-{day}"}
        for n, day in enumerate(days)
    ]
    run_time = datetime(2025, 3, 13)
    run = Run(warehouse, history.RAW, run_time).record(
        SHOP, raw_layer(spark, transactions=transactions), SHOP.rules
    )

    history_dfs = {
        name: Warehouse(spark, warehouse.root).read(name) for name in history.SCHEMAS
    }
    assert all(
        df.dtypes == warehouse.history(name).dtypes for name, df in history_dfs.items()
    )
    runs_df = history_dfs[history.RUNS].selectExpr(
        "run_id", "status", "finished_at > started_at"
    )
    assert_rows_equal(runs_df, [(run.run_id, "passed", True)])
    anomalies_df = history_dfs[history.ANOMALIES].select(
        "id", "run_id", "observed_value", "observed_at", "detected_at"
    )
    assert_rows_equal(
        anomalies_df, [(1, run.run_id, 40.0, datetime(2025, 3, 12), run_time)]
    )


def test_anomalies_from_multiple_runs_use_one_write_and_ids_stay_sequential(
    spark, warehouse
):
    def make_series(baseline, spike_day):
        schema = "table_name string, metric_name string, metric_value double, captured_at timestamp_ntz"
        values = {
            datetime(2025, 3, day): baseline * (40 if day == spike_day else 1)
            for day in range(1, 13)
        }
        return make_df(
            spark,
            schema,
            [("sales", "daily", value, day) for day, value in values.items()],
        )

    first_run, second_run, flat_run, last_run = (
        Run(warehouse, history.RAW) for _ in range(4)
    )
    log_anomalies(
        warehouse, {first_run: make_series(1.0, 9), second_run: make_series(100.0, 2)}
    )
    assert len(warehouse.parts(history.ANOMALIES)) == 1
    flat_run.record_anomalies(make_series(1.0, None))
    last_run.record_anomalies(make_series(1.0, 1))
    anomalies_df = warehouse.history(history.ANOMALIES).selectExpr(
        "id", "run_id", "day(observed_at)"
    )
    assert_rows_equal(
        anomalies_df,
        [(1, first_run.run_id, 9), (2, second_run.run_id, 2), (3, last_run.run_id, 1)],
    )


def test_missing_column_raises_and_leaves_run_in_running_status(spark, warehouse):
    for name, df in raw_layer(spark).items():
        warehouse.replace(SHOP[name].raw_name, df.drop("email"))
    with pytest.raises(MissingColumnError, match="email"):
        validate_raw(Warehouse(spark, warehouse.root), SHOP)
    assert_rows_equal(
        warehouse.history(history.RUNS).select("status", "finished_at"),
        [("running", None)],
    )
    assert warehouse.history(history.RESULTS).isEmpty()


def test_closing_abandoned_runs_and_pruning_metrics_are_idempotent(
    spark, awkward_data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), awkward_data)
    as_of = datetime(2025, 4, 28)
    first_df, second_df = (
        maintenance.close_abandoned_runs(warehouse, SHOP, as_of) for _ in range(2)
    )
    assert_rows_equal(second_df, [(*row[:-1], False) for row in collect_rows(first_df)])
    assert_rows_equal(
        *[maintenance.prune_metrics(warehouse, SHOP, as_of) for _ in range(2)]
    )


def test_backfill_rerun_overwrites_only_requested_date(spark, warehouse):
    customers = [{"_loaded_at": datetime(2025, 3, day, 2)} for day in (2, 3)]
    for name, df in raw_layer(spark, customers=customers).items():
        warehouse.replace(SHOP[name].raw_name, df)
    maintenance.backfill(warehouse, SHOP)
    warehouse.append(
        "raw_customers", raw_layer(spark, customers=[{"_seq": 9}])["customers"]
    )
    results_df = maintenance.backfill(warehouse, SHOP, first_date=date(2025, 3, 3))
    uniqueness_df = results_df.filter("rule_no = 3").select(
        "load_date", "total_rows", "failed_rows"
    )
    assert_rows_equal(
        uniqueness_df, [(date(2025, 3, 2), 1, 0), (date(2025, 3, 3), 3, 3)]
    )


def test_raw_validation_scans_each_table_only_twice(spark, awkward_data):
    raw = RawLayer(spark, awkward_data, SHOP)
    daily_counts_df = aggregate_daily_counts(SHOP, raw, SHOP.rules)
    results_df = validate(
        raw, SHOP.rules, tallies={"transactions": materialize(daily_counts_df)}
    )
    plan_leaves = [
        df._jdf.queryExecution().sparkPlan().collectLeaves()
        for df in (daily_counts_df, results_df)
    ]
    scanned_paths = [
        leaves.apply(n).relation().inputFiles()[0]
        for leaves in plan_leaves
        for n in range(leaves.size())
    ]
    assert [
        sum(table.raw_name in path for path in scanned_paths) for table in SHOP.tables
    ] == [2, 2, 2]

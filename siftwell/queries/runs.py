"""Queries for validation runs, end-to-end jobs and run history maintenance."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from siftwell import history
from siftwell.functions.sql import literal
from siftwell.operators.checks import RESULT_COLUMNS, validate
from siftwell.operators.frames import row_counts, union_labelled
from siftwell.operators.history_audit import audit
from siftwell.plans import maintenance
from siftwell.plans.curation import build_curated, replace_curated_table
from siftwell.plans.refresh import bootstrap, core_tables, land_and_refresh, refresh
from siftwell.plans.validation import (
    Run,
    to_daily_metric_points,
    aggregate_daily_counts,
    log_anomalies,
    run_summaries,
    read_results,
    validate_curated,
    validate_raw,
)
from siftwell.queries.inputs import (
    CURATED_CLOCK,
    HISTORY_TABLES,
    RAW_CLOCK,
    create_curated_warehouse,
    create_warehouse,
    shop_curation,
    create_landing_folder,
)
from siftwell.rules import Rule
from siftwell.session import run_in_parallel, materialize
from siftwell.shop import CUSTOMERS, SHOP
from siftwell.sources.tables import read_history
from siftwell.sources.warehouse import Warehouse


def validate_raw_layer(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Validate the raw layer against all 34 rules, record the run, and return its stored results."""
    warehouse = create_warehouse(spark, data_dir)
    run, _ = validate_raw(warehouse, SHOP, clock)
    return read_results(warehouse, run.run_id).drop("dataset")


def validate_curated_layer(
    spark: SparkSession, data_dir: str, *, clock: datetime = CURATED_CLOCK
) -> DataFrame:
    """Write the curated layer, record a run of its foreign-key and freshness rules, and return the results."""
    warehouse = create_curated_warehouse(spark, data_dir)
    return read_results(
        warehouse, validate_curated(warehouse, SHOP, clock).run_id
    ).drop("dataset")


def validate_curate_revalidate(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_clock: datetime = RAW_CLOCK,
    curated_clock: datetime = CURATED_CLOCK,
) -> DataFrame:
    """Run the refresh job on the ingested data and summarise the raw and curated runs it records."""
    warehouse = create_warehouse(spark, data_dir)
    runs = refresh(warehouse, SHOP, raw_clock, curated_clock)
    return run_summaries(warehouse, SHOP, [run.run_id for run in runs]).selectExpr(
        "dataset",
        "* EXCEPT (dataset, finished_at, watched_rows)",
        "watched_rows AS transaction_rows",
    )


def csv_to_curated_run(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_clock: datetime = RAW_CLOCK,
    curated_clock: datetime = CURATED_CLOCK,
) -> DataFrame:
    """Ingest, curate and validate the CSV export, and return the results of the raw and curated runs."""
    warehouse = create_warehouse(spark)
    land_and_refresh(
        warehouse,
        SHOP,
        create_landing_folder(spark, data_dir),
        raw_clock,
        curated_clock,
    )
    return read_results(warehouse).selectExpr(
        "id", "dataset", *RESULT_COLUMNS, "run_status"
    )


def bootstrap_empty_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse twice and return table row counts after each call to show idempotency."""
    warehouse = create_warehouse(spark)
    landing_dir = create_landing_folder(spark, data_dir)

    def bootstrap_and_count(count_column: str) -> DataFrame:
        bootstrap(warehouse, SHOP, landing_dir)
        tables = {
            name: warehouse.read(name, schema)
            for name, schema in core_tables(SHOP).items()
        }
        return row_counts(tables).withColumnRenamed("row_count", count_column)

    return bootstrap_and_count("rows_after_first").join(
        bootstrap_and_count("rows_after_second"), "table_name"
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, *, clock: datetime = datetime(2025, 4, 29)
) -> DataFrame:
    """Simulate two interrupted refresh attempts and a successful retry, an hour apart, and summarise all runs.

    The first attempt stops after writing its check results, the second after curating only the customers. Each
    attempt relies only on persisted state.
    """
    root = create_warehouse(spark).root
    first_warehouse, second_warehouse, third_warehouse = (
        Warehouse(spark, root, data_dir, without=HISTORY_TABLES) for _ in range(3)
    )

    interrupted_run = Run(first_warehouse, history.RAW, clock)
    interrupted_run.open()
    interrupted_run.record_results(first_warehouse.raw_layer(SHOP), SHOP.rules)

    _, curation = validate_raw(second_warehouse, SHOP, clock + timedelta(hours=1))
    replace_curated_table(second_warehouse, curation, CUSTOMERS)

    refresh(
        third_warehouse,
        SHOP,
        clock + timedelta(hours=2),
        clock + timedelta(hours=2, minutes=5),
    )
    return run_summaries(third_warehouse, SHOP).selectExpr(
        "started_at",
        "dataset",
        "run_id",
        "status",
        "finished_at IS NOT NULL AS closed",
        "first_result_id",
        "checks",
        "metric_points",
        "anomaly_count",
        "watched_rows AS transaction_rows",
    )


def record_run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_clock: datetime = RAW_CLOCK,
    curated_clock: datetime = CURATED_CLOCK,
) -> DataFrame:
    """Record row count, check failure rate and daily volume metrics for a raw and a curated run."""
    warehouse = create_warehouse(spark)
    curation = shop_curation(spark, data_dir)

    def record_metrics(
        dataset: str,
        tables: Mapping[str, DataFrame],
        rules: Sequence[Rule],
        clock: datetime,
    ) -> DataFrame:
        daily_counts = materialize(aggregate_daily_counts(SHOP, tables, rules))
        results = validate(tables, rules, clock, {SHOP.volume.table: daily_counts})
        return Run(warehouse, dataset, clock).record_metrics(
            results, to_daily_metric_points(SHOP, daily_counts)
        )

    raw_metrics, _ = run_in_parallel(
        spark,
        [
            lambda: record_metrics(history.RAW, curation.raw, SHOP.rules, raw_clock),
            lambda: build_curated(warehouse, SHOP, curation),
        ],
    )
    curated_metrics = record_metrics(
        history.CURATED,
        warehouse.curated_layer(SHOP),
        SHOP.curated_rules,
        curated_clock,
    )
    metrics = union_labelled(
        {history.RAW: raw_metrics, history.CURATED: curated_metrics}, "dataset"
    )
    return metrics.selectExpr(
        "dataset", "table_name", "metric_name", "captured_at", "metric_value"
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Log days whose transaction count is more than three standard deviations from the mean, for both layers."""
    warehouse = create_warehouse(spark, data_dir)
    curation = shop_curation(spark, data_dir)
    monitored_table = SHOP.volume.table
    layers = {
        history.RAW: curation.raw,
        history.CURATED: {monitored_table: curation.curated(monitored_table)},
    }
    metrics_by_run = {
        Run(warehouse, name, clock): to_daily_metric_points(
            SHOP, aggregate_daily_counts(SHOP, tables)
        )
        for name, tables in layers.items()
    }
    anomalies = log_anomalies(warehouse, metrics_by_run)
    by_dataset = {
        run.dataset: anomalies.filter(f"run_id = {literal(run.run_id)}")
        for run in metrics_by_run
    }
    return union_labelled(by_dataset, "dataset").selectExpr(
        "dataset",
        "observed_at",
        "id",
        "observed_value",
        "expected_low",
        "expected_high",
        "z_score",
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily check results, using only the data loaded as of each day."""
    results = maintenance.backfill(create_warehouse(spark, data_dir), SHOP)
    return results.selectExpr("clock", "rule_no", "total_rows", "failed_rows", "passed")


def close_abandoned_runs(
    spark: SparkSession, data_dir: str, *, clock: datetime = datetime(2025, 4, 28)
) -> DataFrame:
    """Close crashed runs that have been open for over a day, and return the full updated run log."""
    return maintenance.close_abandoned_runs(
        create_warehouse(spark, data_dir), SHOP, clock
    )


def prune_metrics_history(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Prune the metric history to the current daily series and 60 days of table metrics; return the retained rows."""
    return maintenance.prune_metrics(create_warehouse(spark, data_dir), SHOP, clock)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the run history for orphan rows, duplicates from retried writes, missing records and wrong statuses."""
    return audit(
        dict(zip(history.SCHEMAS, read_history(spark, data_dir, *history.SCHEMAS)))
    )

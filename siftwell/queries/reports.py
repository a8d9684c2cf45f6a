"""Dashboard reports and trends over the stored run history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwell.history import ANOMALIES, METRICS, RAW, RESULTS, RUNS
from siftwell.operators import reports, trends
from siftwell.operators.frames import row_counts, with_global_aggregates
from siftwell.plans.dashboard import publish_reports
from siftwell.queries.inputs import create_curated_warehouse, shop_curation
from siftwell.rules import DIMENSIONS
from siftwell.shop import SHOP
from siftwell.sources.tables import read_history

_DAILY_COUNT_METRIC = SHOP.volume.metric_name


def publish_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dashboard datasets and return the row count of each."""
    published = publish_reports(create_curated_warehouse(spark, data_dir), SHOP)
    counts = with_global_aggregates(
        row_counts(published, "report"),
        published["curated_row_counts"],
        all_rows="sum(row_count)",
    )
    return counts.selectExpr(
        "report",
        "row_count",
        "if(report = 'curated_row_counts', all_rows, NULL) AS curated_rows",
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each dataset."""
    return reports.latest_runs(*read_history(spark, data_dir, RUNS))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs, oldest first."""
    return reports.run_history(*read_history(spark, data_dir, RUNS))


def latest_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check results from each dataset's latest run."""
    return reports.latest_check_results(*read_history(spark, data_dir, RUNS, RESULTS))


def check_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = RAW,
    dimensions: Sequence[str] = DIMENSIONS,
    failing_only: bool = True,
) -> DataFrame:
    """Return a dataset's latest results, filtered by dimension and pass/fail status, most severe failures first."""
    return reports.check_drilldown(
        *read_history(spark, data_dir, RUNS, RESULTS), dataset, dimensions, failing_only
    )


def checks_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed checks per quality dimension in each dataset's latest run."""
    return reports.checks_by_dimension(*read_history(spark, data_dir, RUNS, RESULTS))


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the status of both layers and the counts of passed checks, failed checks and logged anomalies."""
    return reports.health_summary(
        *read_history(spark, data_dir, RUNS, RESULTS, ANOMALIES)
    )


def curation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curated table's row count with the latest recorded raw count to show how many rows are dropped."""
    curated_counts = row_counts(shop_curation(spark, data_dir).layer())
    return reports.curation_yield(
        curated_counts, *read_history(spark, data_dir, RUNS, METRICS)
    )


def report_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets and tables available as report filter options."""
    return reports.report_facets(*read_history(spark, data_dir, RUNS, RESULTS, METRICS))


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored metric points with their dataset, oldest first."""
    return reports.metrics_history(*read_history(spark, data_dir, RUNS, METRICS))


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies from all runs with their dataset, newest first."""
    return reports.recent_anomalies(*read_history(spark, data_dir, RUNS, ANOMALIES))


def row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's recorded row count over time."""
    return reports.row_count_trend(*read_history(spark, data_dir, RUNS, METRICS))


def latest_daily_series(
    spark: SparkSession, data_dir: str, *, dataset: str | None = None
) -> DataFrame:
    """Return the latest recorded transaction count for each day, optionally filtered to one dataset."""
    series = reports.current_series(
        *read_history(spark, data_dir, RUNS, METRICS), _DAILY_COUNT_METRIC, dataset
    )
    return series.orderBy("captured_at")


def volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily volume series with its expected range."""
    return reports.volume_band(
        reports.current_series(
            *read_history(spark, data_dir, RUNS, METRICS), _DAILY_COUNT_METRIC
        )
    )


def mark_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the points in the stored daily series that match a logged anomaly."""
    runs, metrics, anomalies = read_history(spark, data_dir, RUNS, METRICS, ANOMALIES)
    series = reports.current_series(runs, metrics, _DAILY_COUNT_METRIC)
    return reports.mark_anomalous_days(series, runs, anomalies, _DAILY_COUNT_METRIC)


def row_count_shifts(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.25
) -> DataFrame:
    """Detect large row count changes between consecutive runs, which suggest truncated or duplicated loads."""
    return trends.row_count_shifts(
        *read_history(spark, data_dir, RUNS, METRICS), tolerance
    )


def restated_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose recorded volume changed between runs."""
    return trends.restated_days(
        *read_history(spark, data_dir, RUNS, METRICS), _DAILY_COUNT_METRIC
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated failures of a check into incidents, each with its start time and recovery status."""
    return trends.failure_incidents(*read_history(spark, data_dir, RUNS, RESULTS))


def weekly_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate per dataset, week and dimension, alongside the previous week's rate."""
    return trends.weekly_scorecard(*read_history(spark, data_dir, RUNS, RESULTS))

"""The views of the run history that a quality dashboard shows.

Sort orders end with an id. A sort cannot divide equal keys among tasks, and many runs share the same day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell import history
from siftwell.functions.sql import literal, aliased_columns
from siftwell.operators.checks import RESULT_COLUMNS
from siftwell.operators.frames import union_all, union_labelled, with_global_aggregates
from siftwell.operators.joins import lookup, with_reliable_size_estimate
from siftwell.operators.ordered import first_per_key
from siftwell.operators.volume import DEVIATIONS
from siftwell.rules import DIMENSIONS

RUN_ORDER = ("started_at", "run_id")
NEWEST_RUN_FIRST = ("started_at DESC", "run_id DESC")


def join_runs(rows: DataFrame, runs: DataFrame, *run_columns: str) -> DataFrame:
    """The history rows that belong to one of the runs, followed by the named columns of that run."""
    return lookup(rows, runs.selectExpr("run_id", *run_columns), ["run_id"])


def get_metric_points(
    metrics: DataFrame, runs: DataFrame, metric_name: str
) -> DataFrame:
    """One metric's points from the given runs, with ``dataset`` and ``started_at``."""
    return join_runs(
        metrics.filter(f"metric_name = {literal(metric_name)}"),
        runs,
        "dataset",
        "started_at",
    )


def _latest(runs: DataFrame) -> DataFrame:
    return first_per_key(runs, ["dataset"], NEWEST_RUN_FIRST)


def _latest_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    return join_runs(
        results,
        with_reliable_size_estimate(_latest(runs).selectExpr("run_id", "dataset")),
        "dataset",
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """The newest run of each dataset, even if it is still open."""
    return (
        _latest(runs)
        .selectExpr("dataset", "run_id", "status", "started_at", "finished_at")
        .orderBy("dataset")
    )


def run_history(runs: DataFrame) -> DataFrame:
    """All runs, oldest first, with their status in capitals."""
    shown = runs.selectExpr(
        "run_id", "dataset", "upper(status) AS status", "started_at", "finished_at"
    )
    return shown.orderBy(*RUN_ORDER)


def latest_check_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Every result of each dataset's newest run. An older run never stands in for one without results."""
    order = map(
        F.asc_nulls_last, ("dataset", "dimension", "table_name", "column_name", "id")
    )
    return (
        _latest_results(runs, results)
        .selectExpr("dataset", *results.columns)
        .orderBy(*order)
    )


def check_drilldown(
    runs: DataFrame,
    results: DataFrame,
    dataset: str,
    dimensions: Sequence[str] = DIMENSIONS,
    failing_only: bool = True,
) -> DataFrame:
    """The newest results of one dataset in the given dimensions, the most severe failures first."""
    chosen = results.filter(
        f"array_contains({literal(dimensions)}, dimension) AND NOT (passed AND {failing_only})"
    )
    latest = _latest_results(runs.filter(f"dataset = {literal(dataset)}"), chosen)
    # The severities' alphabetical order is also their order of urgency.
    return latest.orderBy("passed", F.asc_nulls_last("severity"), "id").selectExpr(
        *RESULT_COLUMNS
    )


def checks_by_dimension(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Passed and failed checks of each dataset's newest run in all five dimensions, 0 where there are none."""
    dimensions = literal(DIMENSIONS)
    every_dimension = _latest(runs).selectExpr(
        "dataset", f"explode({dimensions}) AS dimension"
    )
    verdicts = _latest_results(
        runs, results.filter(f"array_contains({dimensions}, dimension)")
    )
    return (
        union_all(
            [every_dimension, verdicts.selectExpr("dataset", "dimension", "passed")]
        )
        .selectExpr(
            "*", f"CAST(array_position({dimensions}, dimension) AS INT) AS dimension_no"
        )
        .groupBy("dataset", "dimension", "dimension_no")
        .agg(
            *aliased_columns(
                passed_checks="count_if(passed)", failed_checks="count_if(NOT passed)"
            )
        )
        .orderBy("dataset", "dimension_no")
    )


def health_summary(
    runs: DataFrame, results: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """One row: both layers' newest status, the checks of all newest runs, and all anomalies ever logged."""
    facts = union_all(
        [
            _latest(runs).selectExpr("dataset", "status"),
            _latest_results(runs, results).selectExpr("passed"),
            join_runs(anomalies, runs).selectExpr("true AS is_anomaly"),
        ]
    )
    statuses = [
        f"coalesce(upper(max(status) FILTER (WHERE dataset = '{layer}')), 'N/A') AS {layer}_status"
        for layer in (history.RAW, history.CURATED)
    ]
    return facts.selectExpr(
        *statuses,
        "count_if(passed) AS passed_checks",
        "count_if(NOT passed) AS failed_checks",
        "count(passed) AS total_checks",
        "count(is_anomaly) AS anomaly_count",
    )


def curation_yield(
    curated_counts: DataFrame, runs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Each curated table's size against the raw row count that was recorded last."""
    recorded = get_metric_points(
        metrics, runs.filter(f"dataset = '{history.RAW}'"), history.ROW_COUNT
    )
    newest = first_per_key(
        recorded, ["table_name"], ["captured_at DESC", "metric_value DESC"]
    )
    return curated_counts.join(newest, "table_name", "left").selectExpr(
        "table_name",
        "row_count AS curated_rows",
        "metric_value AS raw_rows",
        "metric_value - row_count AS dropped_rows",
        "round(try_divide(100 * (metric_value - row_count), metric_value), 1) AS dropped_pct",
    )


def report_facets(runs: DataFrame, results: DataFrame, metrics: DataFrame) -> DataFrame:
    """The choices for report filters: datasets with current results and tables with recorded row counts."""
    facets = {
        "dataset": _latest_results(runs, results).selectExpr("dataset AS facet_value"),
        "table_name": get_metric_points(metrics, runs, history.ROW_COUNT).selectExpr(
            "table_name AS facet_value"
        ),
    }
    return union_labelled(facets, "facet").distinct().orderBy("facet", "facet_value")


def metrics_history(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every metric point with the dataset of its run, oldest first."""
    return join_runs(metrics, runs, "dataset").orderBy("captured_at", "run_id")


def recent_anomalies(runs: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The anomalies of all runs with their dataset, newest first."""
    return join_runs(anomalies, runs, "dataset").orderBy(F.desc("detected_at"), "id")


def row_count_trend(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each table's recorded row counts over time, all datasets together."""
    return (
        get_metric_points(metrics, runs, history.ROW_COUNT)
        .selectExpr(
            "table_name",
            "captured_at",
            "metric_value AS row_count",
            "dataset",
            "run_id",
        )
        .orderBy("table_name", "captured_at", "run_id")
    )


def current_series(
    runs: DataFrame, metrics: DataFrame, metric_name: str, dataset: str | None = None
) -> DataFrame:
    """One point per day of a daily metric: that of the newest run that has the day, optionally in one dataset."""
    if dataset is not None:
        runs = runs.filter(f"dataset = {literal(dataset)}")
    points = get_metric_points(metrics, runs, metric_name)
    newest = first_per_key(
        points, ["captured_at"], [*NEWEST_RUN_FIRST, "metric_value DESC"]
    )
    return newest.selectExpr("captured_at", "metric_value", "run_id", "dataset")


def volume_band(series: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """The points of a series with its mean minus and plus so many population standard deviations."""
    # Summing equal fractions can miss their value in the last place, which would put a flat series off its band.
    mean = "if(min(metric_value) = max(metric_value), min(metric_value), avg(metric_value))"
    return with_global_aggregates(
        series, mean=mean, deviation="stddev_pop(metric_value)"
    ).selectExpr(
        "captured_at",
        "metric_value",
        f"mean - {deviations} * deviation AS expected_low",
        f"mean + {deviations} * deviation AS expected_high",
    )


def mark_anomalous_days(
    series: DataFrame, runs: DataFrame, anomalies: DataFrame, metric_name: str
) -> DataFrame:
    """The points that a logged anomaly refers to by value and day, or by value alone if it has no day."""
    logged = join_runs(anomalies.filter(f"metric_name = {literal(metric_name)}"), runs)
    logged = logged.selectExpr("observed_value", "observed_at").distinct()
    probes = series.selectExpr(
        "captured_at", "metric_value", "explode(array(captured_at, NULL)) AS probe"
    )
    matched = probes.join(
        logged,
        F.expr("metric_value = observed_value AND probe <=> observed_at"),
        "left_semi",
    )
    return matched.drop("probe").distinct()

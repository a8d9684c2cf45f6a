"""Run-over-run trends. Runs may be skewed towards one dataset, so a history is never sorted in a single task."""

from pyspark.sql import DataFrame

from siftwell import history
from siftwell.functions.sql import aliased_columns
from siftwell.functions.times import week_start
from siftwell.operators.checks import IS_BLOCKING
from siftwell.operators.ordered import with_previous, with_running_sums
from siftwell.operators.reports import RUN_ORDER, get_metric_points, join_runs


def _metric_values_with_previous(
    runs: DataFrame, metrics: DataFrame, metric_name: str, group_column: str
) -> DataFrame:
    """Return each run's maximum ``value`` per dataset and ``group_column``, with the group's ``previous`` value."""
    grouped_points = get_metric_points(metrics, runs, metric_name).groupBy(
        "dataset", group_column, *RUN_ORDER
    )
    values_df = grouped_points.agg(*aliased_columns(value="max(metric_value)"))
    return with_previous(values_df, ["dataset", group_column], RUN_ORDER, ["value"])


def row_count_shifts(
    runs: DataFrame, metrics: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find run-over-run relative row count changes above ``tolerance``, such as truncated or duplicated loads."""
    return (
        _metric_values_with_previous(runs, metrics, history.ROW_COUNT, "table_name")
        .filter(f"abs(value - previous.value) > {tolerance} * abs(previous.value)")
        .selectExpr(
            "run_id",
            "table_name",
            "dataset",
            "started_at",
            "value AS row_count",
            "previous.run_id AS previous_run_id",
            "previous.value AS previous_count",
            "try_divide(value, previous.value) - 1 AS change_ratio",
        )
    )


def restated_days(runs: DataFrame, metrics: DataFrame, metric_name: str) -> DataFrame:
    """Find days whose recorded count changed between runs of a dataset, e.g. due to late-arriving rows or bad reloads."""
    aggregates = aliased_columns(
        run_count="count(*)",
        restatements="count_if(value != previous.value)",
        first_count="max(value) FILTER (WHERE previous IS NULL)",
        latest_count="max_by(value, (started_at, run_id))",
        min_count="min(value)",
        max_count="max(value)",
    )
    values_df = _metric_values_with_previous(runs, metrics, metric_name, "captured_at")
    return (
        values_df.groupBy("dataset", "captured_at")
        .agg(*aggregates)
        .filter("restatements > 0")
    )


def failure_incidents(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failing runs of a check, with the time of the run that resolved it."""
    check_keys = ["dataset", "table_name", "column_name", "check_name"]
    results_per_run = (
        join_runs(results, runs, "dataset", "started_at")
        .groupBy(*check_keys, *RUN_ORDER)
        .agg(*aliased_columns(passes="CAST(bool_and(passed) AS BIGINT)"))
    )
    incident_aggregates = aliased_columns(
        opening="min((started_at, run_id))",
        last_failed_at="max(started_at) FILTER (WHERE passes = 0)",
        failing_runs="count_if(passes = 0)",
        resolved_at="max(started_at) FILTER (WHERE passes = 1)",
    )
    # Gaps and islands: consecutive failures and the pass that resolves them share the same number of earlier passes.
    return (
        with_running_sums(results_per_run, check_keys, RUN_ORDER, ["passes"])
        .selectExpr("*", "running_passes - passes AS earlier_passes")
        .groupBy(*check_keys, "earlier_passes")
        .agg(*incident_aggregates)
        .filter("failing_runs > 0")
        .selectExpr(
            *check_keys,
            "opening.run_id AS first_run_id",
            "opening.started_at AS opened_at",
            "last_failed_at",
            "failing_runs",
            "resolved_at",
        )
    )


def weekly_scorecard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the check pass rate of finished runs per dataset, dimension and week, with the previous week's rate."""
    count_exprs = {
        "checks": "count(*)",
        "failed_checks": "count_if(NOT passed)",
        "blocking_failures": f"count_if({IS_BLOCKING})",
    }
    previous_week_window = "PARTITION BY dataset, dimension ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        join_runs(results, runs.filter("status != 'running'"), "dataset", "started_at")
        .selectExpr("*", f"{week_start('started_at')} AS week_start")
        .groupBy("dataset", "dimension", "week_start", "run_id")
        .agg(*aliased_columns(**count_exprs))
        .groupBy("dataset", "dimension", "week_start")
        .agg(
            *aliased_columns(
                run_count="count(*)", **{name: f"sum({name})" for name in count_exprs}
            )
        )
        .selectExpr("*", "(checks - failed_checks) / checks AS pass_rate")
        .selectExpr(
            "*", f"max(pass_rate) OVER ({previous_week_window}) AS previous_pass_rate"
        )
    )

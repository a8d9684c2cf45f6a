"""History table maintenance: close crashed runs, prune metrics and backfill results."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from siftwell import history
from siftwell.functions.sql import literal, aliased_columns
from siftwell.model import Suite
from siftwell.operators.backfill import results_by_load_date
from siftwell.operators.checks import RUN_STATUS
from siftwell.operators.frames import union_all
from siftwell.operators.ordered import first_per_key
from siftwell.operators.reports import NEWEST_RUN_FIRST, get_metric_points, join_runs
from siftwell.sources.warehouse import Warehouse

BACKFILLED_RESULTS = "backfilled_results"


def close_abandoned_runs(
    warehouse: Warehouse,
    suite: Suite,
    clock: datetime,
    timeout: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Close runs that have been open longer than ``timeout`` and return the run log with a ``changed`` column.

    A run that stored results for all its checks gets the status derived from them. Any other is marked ``aborted``.
    """
    runs_df = warehouse.history(history.RUNS)
    is_abandoned = f"status = 'running' AND started_at < {literal(clock - timeout)}"
    abandoned_df = runs_df.filter(is_abandoned)
    run_stats_df = (
        join_runs(warehouse.history(history.RESULTS), abandoned_df)
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                checks="count(DISTINCT (table_name, column_name, check_name))",
                verdict=RUN_STATUS,
            )
        )
    )
    expected_checks = (
        f"if(dataset = '{history.RAW}', {len(suite.rules)}, {len(suite.curated_rules)})"
    )
    closed_df = abandoned_df.join(run_stats_df, "run_id", "left").selectExpr(
        "run_id",
        "started_at",
        f"{literal(clock)} AS finished_at",
        "dataset",
        f"if(checks >= {expected_checks}, verdict, 'aborted') AS status",
    )
    stored_df = warehouse.replace(
        history.RUNS,
        union_all([runs_df.filter(f"({is_abandoned}) IS NOT TRUE"), closed_df]),
    )
    flagged_df = stored_df.join(
        abandoned_df.selectExpr("run_id", "true AS changed"), "run_id", "left"
    )
    return flagged_df.selectExpr(
        "run_id",
        "dataset",
        "started_at",
        "finished_at",
        "status",
        "changed IS TRUE AS changed",
    )


def prune_metrics(
    warehouse: Warehouse,
    suite: Suite,
    clock: datetime,
    retention: timedelta = timedelta(days=60),
) -> DataFrame:
    """Keep only the latest count for each day, plus other metrics within ``retention``, and return the pruned table.

    Duplicate points and points from runs missing from the run log are also dropped. The old table remains readable
    until the new one is fully written.
    """
    runs_df = warehouse.history(history.RUNS)
    metrics_df = warehouse.history(history.METRICS)
    daily_metric = suite.volume.metric_name
    latest_daily_df = first_per_key(
        get_metric_points(metrics_df, runs_df, daily_metric),
        ["dataset", "table_name", "captured_at"],
        [*NEWEST_RUN_FIRST, "metric_value DESC"],
    )
    recent_df = metrics_df.filter(
        f"metric_name != {literal(daily_metric)} AND captured_at >= {literal(clock - retention)}"
    )
    retained_df = union_all(
        [
            latest_daily_df.select(*metrics_df.columns),
            join_runs(recent_df, runs_df).distinct(),
        ]
    )
    return warehouse.replace(history.METRICS, retained_df)


def backfill(
    warehouse: Warehouse,
    suite: Suite,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Recompute and overwrite the daily results for each load date in the range. Return the results for all dates."""
    in_range = f"load_date BETWEEN {literal(first_date)} AND {literal(last_date)}"
    recomputed_df = results_by_load_date(warehouse.raw_layer(suite), suite).filter(
        in_range
    )
    other_dates_df = warehouse.read(BACKFILLED_RESULTS, recomputed_df.schema).filter(
        f"NOT ({in_range})"
    )
    # Each date has one row per rule, far too few to partition by date. Sorting enables data skipping instead.
    return warehouse.replace(
        BACKFILLED_RESULTS,
        union_all([recomputed_df, other_dates_df]).orderBy("load_date", "rule_no"),
    )


def compact(warehouse: Warehouse, *table_names: str) -> None:
    """Compact the small parts appended by runs or batches into one part of evenly sized files per table."""
    for name in table_names:
        if len(warehouse.parts(name)) > 1:
            warehouse.replace(
                name, warehouse.read(name).hint("rebalance"), warehouse.notes(name)
            )

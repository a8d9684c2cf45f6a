"""Identify the column values that contribute most to anomalies in a table's daily volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.sql import as_pushdown_barrier, literal, aliased_columns, quote
from siftwell.operators.frames import cells, with_global_aggregates
from siftwell.operators.volume import daily_counts, event_day, with_z_scores


def explain_anomalies(
    df: DataFrame, time_column: str, columns: Sequence[str], top_n: int = 5
) -> DataFrame:
    """For each outlier day and column, return the values whose count deviates most from their non-outlier daily mean.

    A value can also contribute by being absent, but only if its baseline count is at least the smallest deviation
    among the top values present. Only those few candidates are evaluated on every outlier day.
    """
    # Safe to collect: at most one ninth of the days can lie three standard deviations from the mean.
    outlier_days, num_baseline_days = (
        with_z_scores(daily_counts(df, time_column))
        .selectExpr(
            "collect_list(event_day) FILTER (WHERE is_anomaly)",
            "count_if(NOT is_anomaly)",
        )
        .first()
    )
    outlier_days_expr = f"CAST({literal(sorted(outlier_days))} AS ARRAY<DATE>)"
    counts_df = _count_rows_per_value(df, time_column, columns, outlier_days_expr)
    thresholds_df = (
        _top_contributors(counts_df, "map_keys(by_day)", num_baseline_days, top_n)
        .filter(f"driver_rank = {top_n}")
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                movement=f"if(count(*) = {len(outlier_days)}, min(movement), 0)"
            )
        )
    )
    candidates_df = with_global_aggregates(
        counts_df,
        thresholds_df,
        bars="map_from_entries(collect_list((column_name, movement)))",
    )
    candidate_days_expr = (
        f"if(ordinary_rows < bars[column_name], map_keys(by_day), {outlier_days_expr})"
    )
    return _top_contributors(
        candidates_df, candidate_days_expr, num_baseline_days, top_n
    ).selectExpr(
        "event_day",
        "column_name",
        "driver_rank",
        "value AS column_value",
        "row_count",
        f"ordinary_rows / {num_baseline_days} AS usual_rows",
    )


def _count_rows_per_value(
    df: DataFrame, time_column: str, columns: Sequence[str], outlier_days_expr: str
) -> DataFrame:
    """Count each value's rows per outlier day (``by_day``) and in total on all other days (``ordinary_rows``)."""
    dated_df = df.selectExpr(
        *map(quote, columns),
        f"{as_pushdown_barrier(event_day(df, time_column))} AS _day",
    )
    outlier_day = (
        f"if(array_contains({outlier_days_expr}, _day), _day, NULL) AS outlier_day"
    )
    totals = aliased_columns(
        ordinary_rows="sum(if(outlier_day IS NULL, copies, 0))",
        by_day="map_from_entries(collect_list((outlier_day, copies)) FILTER (WHERE outlier_day IS NOT NULL))",
    )
    return (
        cells(dated_df.filter("_day IS NOT NULL"), columns, outlier_day)
        .groupBy("column_name", "value", "outlier_day")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("column_name", "value")
        .agg(*totals)
    )


def _top_contributors(
    counts_df: DataFrame, days_expr: str, num_baseline_days: int, top_n: int
) -> DataFrame:
    """Return the top values per day and column. Spark applies the limit both before and after the shuffle."""
    rank = "row_number() OVER (PARTITION BY event_day, column_name ORDER BY movement DESC, value NULLS LAST)"
    return (
        counts_df.selectExpr("*", f"explode({days_expr}) AS event_day")
        .selectExpr(
            "column_name",
            "value",
            "ordinary_rows",
            "event_day",
            "coalesce(by_day[event_day], 0) AS row_count",
        )
        .selectExpr(
            "*", f"abs(row_count * {num_baseline_days} - ordinary_rows) AS movement"
        )
        .selectExpr("*", f"{rank} AS driver_rank")
        .filter(f"driver_rank <= {top_n}")
    )

"""Completeness and timeliness metrics per load, per day and per feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from siftwell.functions.sql import (
    as_pushdown_barrier,
    literal,
    aliased_columns,
    names,
    quote,
)
from siftwell.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    age_seconds,
    interval_to_units,
    time_bucket,
)
from siftwell.model import LOAD_ORDER, Table
from siftwell.operators.curation import deduplicate_keep_first
from siftwell.operators.frames import union_all
from siftwell.operators.ordered import exact_quantiles
from siftwell.operators.volume import with_z_scores
from siftwell.rules import Fresh


def load_metrics(raw_df: DataFrame, table: Table) -> DataFrame:
    """Compute each load's row count, null cell percentage, duplicate key percentage and freshness lag in hours."""
    key = quote(table.key)
    time_exprs = [
        table[rule.column].parsed for rule in table.rules if isinstance(rule, Fresh)
    ]
    load_stats = raw_df.groupBy("_loaded_at").agg(
        *aliased_columns(
            row_count="count(*)",
            keyed_rows=f"count({key})",
            null_cells=" + ".join(
                f"count_if({quote(column)} IS NULL)" for column in table.columns
            ),
            newest=f"max(CAST({time_exprs[0] if time_exprs else 'NULL'} AS TIMESTAMP_NTZ))",
        )
    )
    # Every row with a non-null key is a duplicate except the key's first occurrence, which is in its earliest load.
    new_key_counts = (
        raw_df.filter(f"{key} IS NOT NULL")
        .groupBy(table.key)
        .agg(*aliased_columns(_loaded_at="min(_loaded_at)"))
        .groupBy("_loaded_at")
        .agg(*aliased_columns(new_keys="count(*)"))
    )
    return load_stats.join(new_key_counts, "_loaded_at", "left").selectExpr(
        "_loaded_at",
        "row_count",
        f"100 * null_cells / (row_count * {len(table.columns)}) AS null_pct",
        "100 * (keyed_rows - coalesce(new_keys, 0)) / row_count AS duplicate_pct",
        f"{interval_to_units('_loaded_at - newest', HOUR)} AS freshness_lag_hours",
    )


def arrival_lags(raw_df: DataFrame, table: Table, time_column: str) -> DataFrame:
    """Compute the exact median, p95 and maximum arrival lag and the number of late arrivals per event day.

    Each key counts once, using its first row with an event time. It is late if loaded after the day following the event.
    """
    parsed_df = raw_df.selectExpr(
        quote(table.key),
        *LOAD_ORDER,
        f"{as_pushdown_barrier(table[time_column].parsed)} AS _time",
    )
    lags = deduplicate_keep_first(
        parsed_df.filter(f"{quote(table.key)} IS NOT NULL AND _time IS NOT NULL"), table
    ).selectExpr(
        "CAST(_time AS DATE) AS event_day",
        "_loaded_at - _time AS lag",
        "datediff(CAST(_loaded_at AS DATE), CAST(_time AS DATE)) > 1 AS is_late",
    )
    probabilities = {"median_lag_hours": 0.5, "p95_lag_hours": 0.95, "max_lag_hours": 1}
    quantiles = exact_quantiles(
        lags,
        ["event_day"],
        "lag",
        f"CAST(lag AS BIGINT) DIV {10 * MINUTE}",
        probabilities,
    )
    late_counts = lags.groupBy("event_day").agg(
        *aliased_columns(late_rows="count_if(is_late)")
    )
    return quantiles.join(late_counts, "event_day").selectExpr(
        "event_day",
        "value_count AS row_count",
        "late_rows",
        *[f"{interval_to_units(name, HOUR)} AS {name}" for name in probabilities],
    )


def segment_freshness(
    df: DataFrame,
    segment_columns: Sequence[str],
    time_column: str,
    as_of: datetime,
    max_days: float,
) -> DataFrame:
    """Check freshness per segment of a typed table, so that active feeds do not mask a stale one."""
    return (
        df.groupBy(*segment_columns)
        .agg(
            *aliased_columns(
                row_count="count(*)", latest_ts=f"max({quote(time_column)})"
            )
        )
        .selectExpr(
            "*",
            f"CAST({age_seconds('latest_ts', literal(as_of))} AS DOUBLE) / {DAY} AS staleness_days",
        )
        .selectExpr("*", f"coalesce(staleness_days <= {max_days}, false) AS passed")
    )


def monitor_feeds(
    events: DataFrame,
    feed_column: str,
    id_column: str,
    time_column: str,
    as_of: datetime,
    max_days: float,
) -> DataFrame:
    """Compute uniqueness, freshness and hourly volume per feed of a typed event table. Null counts as a separate feed."""
    feed_expr = quote(feed_column)
    time_expr = quote(time_column)
    freshness_df = segment_freshness(
        events, [feed_column], time_column, as_of, max_days
    )
    # A unique id belongs to exactly one feed, so cross-feed duplicates can be counted without joining back to the events.
    unique_ids = (
        events.filter(f"{quote(id_column)} IS NOT NULL")
        .groupBy(id_column)
        .agg(*aliased_columns(copies="count(*)", **{feed_column: f"max({feed_expr})"}))
        .filter("copies = 1")
        .selectExpr(feed_expr, "-1 AS repeats")
    )
    id_counts = events.groupBy(feed_column).agg(
        *aliased_columns(repeats=f"count({quote(id_column)})")
    )
    hourly_counts = (
        events.filter(f"{time_expr} IS NOT NULL")
        .selectExpr(feed_expr, f"{time_bucket(time_expr, HOUR)} AS hour_no")
        .groupBy(feed_column, "hour_no")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    hourly_stats = with_z_scores(hourly_counts, [feed_column]).selectExpr(
        feed_expr, "series_mean", "series_sd", "is_anomaly"
    )
    aggregates = aliased_columns(
        total_rows="max(row_count)",
        duplicate_rows="sum(repeats)",
        latest_ts="max(latest_ts)",
        fresh="max(passed)",
        series_hours="count(is_anomaly)",
        series_mean="max(series_mean)",
        series_sd="max(series_sd)",
        anomalous_hours="count_if(is_anomaly)",
    )
    return (
        union_all([freshness_df, id_counts, unique_ids, hourly_stats])
        .groupBy(feed_column)
        .agg(*aggregates)
    )


def activity_spans(
    df: DataFrame, feed_columns: Sequence[str], time_expr: str, gap_seconds: int
) -> DataFrame:
    """Return each feed's first and last event time per bucket of ``gap_seconds``. Also supports streaming input.

    A longer gap cannot fit inside one bucket, so ``find_feed_gaps`` needs only these two timestamps.
    """
    return (
        df.selectExpr(*map(quote, feed_columns), f"{time_expr} AS _time")
        .selectExpr("*", f"{time_bucket('_time', gap_seconds)} AS slot")
        .groupBy(*feed_columns, "slot")
        .agg(*aliased_columns(first_time="min(_time)", last_time="max(_time)"))
    )


def find_feed_gaps(
    spans: DataFrame, feed_columns: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between a feed's consecutive events, given its ``activity_spans``."""
    gap_start_expr = f"lag(last_time) OVER (PARTITION BY {names(feed_columns)} ORDER BY slot) AS gap_start"
    return (
        spans.selectExpr(
            *map(quote, feed_columns), gap_start_expr, "first_time AS gap_end"
        )
        .filter(f"gap_end - gap_start > INTERVAL {gap_seconds} SECONDS")
        .selectExpr(
            "*", f"{interval_to_units('gap_end - gap_start', HOUR)} AS gap_hours"
        )
    )

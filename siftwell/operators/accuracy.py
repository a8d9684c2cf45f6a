"""Accuracy checks for rows that pass every column rule but are likely to be incorrect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.numbers import amount_bucket
from siftwell.functions.sql import literal, aliased_columns, quote, stack, struct
from siftwell.functions.times import interval_to_units, time_bucket
from siftwell.operators.frames import with_global_aggregates
from siftwell.operators.joins import (
    get_salt_bucket_counts,
    lookup,
    with_reliable_size_estimate,
)
from siftwell.operators.ordered import exact_quantiles, with_previous

# Time bucket width for near-duplicate detection, as a multiple of the gap. About a tenth of rows land in two buckets.
_GAPS_PER_SLICE = 10


def find_inconsistencies(transactions: DataFrame) -> DataFrame:
    """Return one row per violation: a mismatched total, or a timestamp before ``signup_date`` or after ``_loaded_at``."""
    total_diff = "total_amount - quantity * unit_price"
    days_before_signup = "datediff(signup_date, CAST(transaction_ts AS DATE))"
    differences = {
        "total_mismatch": f"if(abs({total_diff}) > 0.01, {total_diff}, NULL)",
        "before_signup": f"if({days_before_signup} > 0, {days_before_signup}, NULL)",
        "after_load": f"if(transaction_ts > _loaded_at, {interval_to_units('transaction_ts - _loaded_at', 1)}, NULL)",
    }
    checks = [
        struct(violation=literal(name), difference=f"CAST({expr} AS DOUBLE)")
        for name, expr in differences.items()
    ]
    return transactions.selectExpr("transaction_id", stack(checks)).filter(
        "difference IS NOT NULL"
    )


def find_near_duplicates(
    df: DataFrame,
    id_column: str,
    time_column: str,
    match_columns: Sequence[str],
    gap_seconds: int,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return rows that follow a matching row within the gap, adding ``previous_id`` and ``gap_seconds``.

    Groups are partitioned into time buckets so that large ones are sorted in parallel. Rows near the end of a bucket are
    replicated to the next one, where they serve only as predecessors. If ``sample_from`` shows heavy skew in a single
    bucket, the buckets are split further.
    """
    timestamp = quote(time_column)
    bucket_seconds = max(gap_seconds, 1) * _GAPS_PER_SLICE
    max_gap = f"INTERVAL {gap_seconds} SECONDS"
    gap = f"{timestamp} - previous.{timestamp}"
    current_bucket = time_bucket(timestamp, bucket_seconds)
    next_bucket = time_bucket(f"{timestamp} + {max_gap}", bucket_seconds)
    partition_keys = [*match_columns, "_slice"]
    sample_from = df if sample_from is None else sample_from
    skewed_keys = get_salt_bucket_counts(
        sample_from.selectExpr("*", f"{current_bucket} AS _slice"), partition_keys
    )
    bucketed = df.selectExpr(
        "*", f"explode(sequence({current_bucket}, {next_bucket})) AS _slice"
    )
    return (
        with_previous(
            bucketed, partition_keys, [time_column, id_column], split=bool(skewed_keys)
        )
        .filter(f"{gap} <= {max_gap} AND _slice = {current_bucket}")
        .selectExpr(
            *map(quote, df.columns),
            f"previous.{quote(id_column)} AS previous_id",
            f"{interval_to_units(gap, 1)} AS gap_seconds",
        )
    )


def find_iqr_outliers(
    df: DataFrame,
    key: str,
    amount_column: str,
    iqr_multiplier: int = 3,
    min_rows: int = 20,
) -> DataFrame:
    """Return rows whose amount is more than ``iqr_multiplier`` IQRs outside the exact quartiles for their key."""
    margin = f"{iqr_multiplier} * (q3 - q1)"
    bounds = (
        exact_quantiles(
            df,
            [key],
            amount_column,
            amount_bucket(quote(amount_column)),
            {"q1": 0.25, "q3": 0.75},
        )
        .filter(f"value_count >= {min_rows}")
        .selectExpr(
            quote(key),
            f"q1 - {margin} AS expected_low",
            f"q3 + {margin} AS expected_high",
        )
    )
    return lookup(df, with_reliable_size_estimate(bounds), [key]).filter(
        f"{quote(amount_column)} NOT BETWEEN expected_low AND expected_high"
    )


def flag_daily_revenue_outliers(
    df: DataFrame, day_expr: str, amount_expr: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact daily revenue and flag days outside the IQR bounds calculated over all days."""
    daily_revenue = (
        df.selectExpr(
            f"{day_expr} AS event_day",
            f"CAST({amount_expr} AS DECIMAL(18, 2)) AS amount",
        )
        .groupBy("event_day")
        .agg(*aliased_columns(revenue="coalesce(sum(amount), 0)"))
    )
    # Spark's percentiles return doubles, so index into the sorted values to preserve decimal precision.
    # The collected array stays small because it has one element per day.
    quartile_template = (
        "get(sort_array(collect_list(revenue)), CAST(ceil({} * count(*)) AS INT) - 1)"
    )
    return (
        with_global_aggregates(
            daily_revenue,
            q1=quartile_template.format(0.25),
            q3=quartile_template.format(0.75),
        )
        .selectExpr(
            "event_day",
            "revenue",
            f"CAST(q1 - {iqr_multiplier} * (q3 - q1) AS DECIMAL(30, 3)) AS expected_low",
            f"CAST(q3 + {iqr_multiplier} * (q3 - q1) AS DECIMAL(30, 3)) AS expected_high",
        )
        .selectExpr(
            "*", "revenue < expected_low OR revenue > expected_high AS is_anomaly"
        )
    )

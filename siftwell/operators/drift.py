"""Detect distribution drift between baseline and current data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.numbers import amount_bucket
from siftwell.functions.sql import aliased_columns, quote
from siftwell.operators.frames import (
    cells,
    union_all,
    values_frame,
    with_group_aggregates,
)
from siftwell.operators.ordered import with_running_sums

PSI_LIMIT = 0.1
# The Kolmogorov-Smirnov coefficient for a significance level of 1 percent.
KS_COEFFICIENT = 1.63

_PERIOD_COUNTS = {"before": "count_if(NOT is_current)", "after": "count_if(is_current)"}


def population_stability(
    df: DataFrame, columns: Sequence[str], is_current: str
) -> DataFrame:
    """Compute each column's population stability index (PSI) between rows matching ``is_current`` and the rest.

    Each distinct value, including null, is a bin. Counts are smoothed by 0.5 so that bins seen in only one period
    still contribute.
    """
    column_names_df = values_frame(df.sparkSession, "column_name", columns)
    bin_counts_df = (
        union_all([cells(df, columns, f"{is_current} AS is_current"), column_names_df])
        .groupBy("column_name", "value")
        .agg(*aliased_columns(**_PERIOD_COUNTS))
    )
    total_exprs = {
        "classes": "count_if(before + after > 0)",
        "baseline_rows": "sum(before)",
        "current_rows": "sum(after)",
    }
    baseline_freq = "((before + 0.5D) / (baseline_rows + 0.5D * classes))"
    current_freq = "((after + 0.5D) / (current_rows + 0.5D * classes))"
    is_comparable = "before + after > 0 AND baseline_rows > 0 AND current_rows > 0"
    return (
        with_group_aggregates(bin_counts_df, "column_name", **total_exprs)
        .groupBy("column_name", *total_exprs)
        .agg(
            *aliased_columns(
                psi=f"sum(if({is_comparable}, ({current_freq} - {baseline_freq}) * ln({current_freq} / {baseline_freq}), NULL))"
            )
        )
        .selectExpr("*", f"psi > {PSI_LIMIT} AS drifted")
    )


def distribution_shift(
    df: DataFrame, group_column: str, amount_column: str, is_current: str
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test of current against baseline amounts for each group."""
    value_counts_df = (
        df.filter(f"{quote(amount_column)} IS NOT NULL")
        .selectExpr(
            quote(group_column), quote(amount_column), f"{is_current} AS is_current"
        )
        .groupBy(group_column, amount_column)
        .agg(*aliased_columns(**_PERIOD_COUNTS))
    )
    cdf_distance = "abs(try_divide(running_before, total_before) - try_divide(running_after, total_after))"
    sample_size_factor = "try_divide(baseline_rows + current_rows, CAST(baseline_rows AS DOUBLE) * current_rows)"
    return (
        with_running_sums(
            value_counts_df,
            [group_column],
            [amount_column],
            list(_PERIOD_COUNTS),
            amount_bucket(quote(amount_column)),
        )
        .groupBy(group_column)
        .agg(
            *aliased_columns(
                baseline_rows="sum(before)",
                current_rows="sum(after)",
                ks_distance=f"max({cdf_distance})",
            )
        )
        .selectExpr(
            "*", f"{KS_COEFFICIENT} * sqrt({sample_size_factor}) AS critical_distance"
        )
        .selectExpr("*", "ks_distance > critical_distance AS drifted")
    )

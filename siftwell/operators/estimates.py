"""Approximate profiling for tables too large to profile exactly on every load. Only aggregates are shuffled."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import deterministic_random
from siftwell.functions.parsing import parse_number
from siftwell.functions.sql import (
    as_pushdown_barrier,
    literal,
    aliased_columns,
    quote,
    struct,
)
from siftwell.operators.frames import cells
from siftwell.operators.row_rules import flag_name, with_failure_flags
from siftwell.operators.volume import event_day
from siftwell.rules import RowRule

# 2^14 registers: 8 KiB per sketch and a standard error of 0.8 percent.
_HLL_BITS = 14
# Partial sketches are first merged into this many groups, so no single task merges sketches from every partition.
_MERGE_GROUPS = 256
_HOT_KEY_BUCKETS = 16_384


def _hll_sketch_expr(column: str) -> str:
    # Hash values first so that empty strings are counted; hll_sketch_agg would otherwise skip them.
    return f"hll_sketch_agg(if({quote(column)} IS NULL, NULL, xxhash64({quote(column)})), {_HLL_BITS})"


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``filled_rows``) and HyperLogLog ``distinct_estimate``."""
    partial_aggs, final_aggs = {}, []
    for i, column in enumerate(columns):
        partial_aggs |= {
            f"filled_{i}": f"count({quote(column)})",
            f"sketch_{i}": _hll_sketch_expr(column),
        }
        non_null_count = f"coalesce(sum(filled_{i}), 0)"
        estimate = (
            f"least(hll_sketch_estimate(hll_union_agg(sketch_{i})), {non_null_count})"
        )
        final_aggs.append(
            struct(
                column_name=literal(column),
                filled_rows=non_null_count,
                distinct_estimate=estimate,
            )
        )
    return (
        df.selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
        .groupBy("_group")
        .agg(*aliased_columns(**partial_aggs))
        .selectExpr(f"array({', '.join(final_aggs)}) AS profile")
        .selectExpr("inline(profile)")
    )


def daily_quantiles(
    df: DataFrame,
    time_column: str,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily quantiles of the positive numbers in each string column, within ``1 / accuracy`` rank error."""
    positive_exprs = [
        f"nullif(greatest({parse_number(quote(c))}, 0), 0) AS {quote(c)}"
        for c in columns
    ]
    probabilities = literal(list(quantiles.values()))
    summaries = [
        struct(
            column_name=literal(column),
            value_count=f"count({quote(column)})",
            found=f"percentile_approx({quote(column)}, {probabilities}, {accuracy})",
        )
        for column in columns
    ]
    return (
        df.selectExpr(
            f"{as_pushdown_barrier(event_day(df, time_column))} AS event_day",
            *positive_exprs,
        )
        .filter("event_day IS NOT NULL")
        .groupBy("event_day")
        .agg(*aliased_columns(summaries=f"array({', '.join(summaries)})"))
        .selectExpr("event_day", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (found)",
            *[f"found[{i}] AS {name}" for i, name in enumerate(quantiles)],
        )
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.005
) -> DataFrame:
    """Return values that account for at least ``min_fraction`` of a column's non-null rows, with their counts.

    The first pass counts rows in a fixed number of hash buckets. A frequent value always falls in a frequent bucket,
    so the second pass only needs to count values in those buckets and has no false negatives.
    """
    values_df = (
        cells(df, columns)
        .filter("value IS NOT NULL")
        .selectExpr(
            "column_name",
            "value AS key_value",
            f"pmod(xxhash64(value), {_HOT_KEY_BUCKETS}) AS bucket",
        )
    )
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .count()
        .selectExpr("*", "sum(`count`) OVER (PARTITION BY column_name) AS filled_rows")
        .filter(f"`count` >= {min_fraction} * filled_rows")
    )
    # The broadcast side has at most 1 / min_fraction rows per column.
    return (
        values_df.join(F.broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "key_value")
        .agg(
            *aliased_columns(estimated_rows="count(*)", filled_rows="max(filled_rows)")
        )
        .filter(f"estimated_rows >= {min_fraction} * filled_rows")
    )


def daily_sketches(df: DataFrame, time_column: str, column: str) -> DataFrame:
    """Return the exact ``row_count`` and a mergeable HLL ``sketch`` of the column's non-null values for each day."""
    return (
        df.filter(f"{quote(column)} IS NOT NULL")
        .selectExpr(f"{event_day(df, time_column)} AS event_day", quote(column))
        .groupBy("event_day")
        .agg(
            *aliased_columns(
                row_count="count(event_day)", sketch=_hll_sketch_expr(column)
            )
        )
        .filter("row_count > 0")
    )


def estimate_distinct_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the ``distinct_estimate`` for an inclusive date range by merging ``daily_sketches`` output."""
    in_range_df = sketches_df.filter(
        f"event_day BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    return in_range_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"
    )


def rolling_distinct(sketches_df: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Estimate distinct counts over the named trailing calendar-day windows for each day that has a sketch."""
    estimate_template = (
        "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {}))"
    )
    estimate_exprs = {
        name: estimate_template.format(days) for name, days in windows.items()
    }
    return (
        sketches_df.selectExpr(
            "*", f"explode(sequence(0, {max(windows.values()) - 1})) AS age"
        )
        .selectExpr(
            "date_add(event_day, age) AS event_day", "age", "row_count", "sketch"
        )
        .groupBy("event_day")
        .agg(
            *aliased_columns(
                row_count="sum(row_count) FILTER (WHERE age = 0)", **estimate_exprs
            )
        )
        .filter("row_count IS NOT NULL")
    )


def sampled_failure_rates(
    raw_df: DataFrame, rules: Sequence[RowRule], fraction: float, seed: int
) -> DataFrame:
    """Estimate each row rule's failure rate from a deterministic sample based only on the seed and ``_seq``."""
    sample_df = with_failure_flags(
        raw_df.filter(f"{deterministic_random('_seq', seed, 'sample')} < {fraction}"),
        rules,
    )
    failure_structs = [
        struct(rule_no=str(rule.number), sample_failures=f"count_if({flag_name(rule)})")
        for rule in rules
    ]
    return (
        sample_df.selectExpr(
            "count(*) AS sample_rows",
            f"array({', '.join(failure_structs)}) AS failures",
        )
        .withColumn("total_rows", raw_df.selectExpr("count(*)").scalar())
        .selectExpr("total_rows", "sample_rows", "inline(failures)")
        .selectExpr(
            "rule_no",
            "total_rows",
            "sample_rows",
            "sample_failures",
            "try_divide(sample_failures, sample_rows) AS estimated_rate",
        )
    )

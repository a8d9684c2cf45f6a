"""Order-dependent operators that avoid shuffling a whole group to one task.

A standard window sorts each group in a single task. These operators split a group into blocks that are sorted in
parallel, with one summary row per block carrying state to the next. Blocks are equal-sized range partitions, unless
the caller provides a cheaper ``block_expr`` that is non-decreasing in the sort order and bounds the block size.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from siftwell.functions.sql import aliased_columns, names, quote
from siftwell.operators.frames import union_all
from siftwell.session import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the ``order_by`` expressions.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {names(keys)} ORDER BY {', '.join(order_by)}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def _partition_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: str | None = None,
) -> DataFrame:
    if block_expr:
        return df.selectExpr("*", f"{block_expr} AS _block")
    # Spark samples the range boundaries, so materialize to give the rows and their summaries the same blocks.
    return materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _block"
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
    split: bool = True,
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``order_by`` and ``value_columns``, null for a group's first row.

    The ``order_by`` columns must be unique within a group. Disable ``split`` only if no group can be large.
    """
    row_struct = f"struct({names([*order_by, *value_columns])})"
    if not split:
        return df.selectExpr(
            "*",
            f"lag({row_struct}) OVER (PARTITION BY {names(keys)} ORDER BY {names(order_by)}) AS previous",
        )
    df = _partition_by_range(df, keys, order_by).selectExpr(
        "*", f"{row_struct} AS _row"
    )
    # Only the first and last groups in a range partition can cross its boundaries.
    sort_key = f"struct({names(keys)}, _row)"
    boundaries_df = df.groupBy("_block").agg(
        *aliased_columns(ends=f"array(min({sort_key}), max({sort_key}))")
    )
    carryover_df = (
        boundaries_df.selectExpr("_block", "inline(ends)")
        .groupBy(*keys, "_block")
        .agg(*aliased_columns(_row="max(_row)"))
        .selectExpr(
            *map(quote, keys),
            f"lead(_block) OVER (PARTITION BY {names(keys)} ORDER BY _block) AS _block",
            "_row",
            "true AS _carried",
        )
        .filter("_block IS NOT NULL")
    )
    return (
        union_all([df, carryover_df])
        .selectExpr(
            "*",
            f"lag(_row) OVER (PARTITION BY {names(keys)}, _block ORDER BY _row) AS previous",
        )
        .filter("_carried IS NULL")
        .drop("_block", "_row", "_carried")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_columns: Sequence[str],
    block_expr: str | None = None,
) -> DataFrame:
    """For each count column, add the inclusive cumulative sum ``running_<name>`` and the group's ``total_<name>``.

    The ``order_by`` columns must be unique within a group.
    """
    df = _partition_by_range(df, keys, order_by, block_expr)
    partition_by = f"PARTITION BY {names(keys)}"
    preceding_blocks_window = f"{partition_by} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover_df = (
        df.groupBy(*keys, "_block")
        .agg(*aliased_columns(**{column: f"sum({column})" for column in count_columns}))
        .selectExpr(
            *map(quote, keys),
            "_block",
            *[
                f"sum({column}) OVER ({preceding_blocks_window}) AS {column}"
                for column in count_columns
            ],
            *[
                f"sum({column}) OVER ({partition_by}) AS _all_{column}"
                for column in count_columns
            ],
            "true AS _carried",
        )
    )
    running_window = f"{partition_by}, _block ORDER BY _carried NULLS LAST, {names(order_by)} ROWS UNBOUNDED PRECEDING"
    return (
        union_all([df, carryover_df])
        .selectExpr(
            "*",
            *[
                f"sum({column}) OVER ({running_window}) AS running_{column}"
                for column in count_columns
            ],
            *[
                f"max(_all_{column}) OVER ({running_window}) AS total_{column}"
                for column in count_columns
            ],
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried", *[f"_all_{column}" for column in count_columns])
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    block_expr: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``value_count`` (n) and the value at rank ceil(p * n) for each quantile p, ignoring nulls.

    Rows are aggregated by value before ranking, and ``block_expr`` splits the distinct values into ranges.
    """
    counts_df = (
        df.filter(f"{quote(column)} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(*aliased_columns(copies="count(*)"))
    )
    probabilities = {
        name: Fraction(str(probability)) for name, probability in quantiles.items()
    }
    quantile_exprs = {
        name: f"min({quote(column)}) FILTER (WHERE running_copies * {p.denominator} >= total_copies * {p.numerator})"
        for name, p in probabilities.items()
    }
    ranked_df = with_running_sums(counts_df, keys, [column], ["copies"], block_expr)
    return ranked_df.groupBy(*keys).agg(
        *aliased_columns(value_count="sum(copies)", **quantile_exprs)
    )

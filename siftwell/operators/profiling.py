"""Exact profiling of raw string columns, and rule inference from those profiles.

All columns are unpivoted and profiled in one pass. Rows are first aggregated by value, so a heavily skewed value
reduces to a single row. Columns are identified by index, which is cheaper to hash than table and column names.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, aliased_columns, names
from siftwell.functions.text import shape
from siftwell.model import Suite
from siftwell.operators.frames import union_all, values_frame, with_group_aggregates


def _declared_columns(suite: Suite) -> list[tuple[str, str]]:
    return [(table.name, column) for table in suite.tables for column in table.columns]


def _column_name_exprs(
    suite: Suite,
    index_column: str = "column_no",
    table_alias: str = "table_name",
    column_alias: str = "column_name",
) -> list[str]:
    """Build the expressions that map a column index back to its table and column names."""
    return [
        f"{literal(_declared_columns(suite))}[{index_column}][{i}] AS {alias}"
        for i, alias in enumerate((table_alias, column_alias))
    ]


def _unpivot_cells(
    raw_dfs: Mapping[str, DataFrame], suite: Suite, *id_exprs: str
) -> DataFrame:
    """Unpivot all source columns into ``column_no`` and ``value``, keeping ``id_exprs`` on each row."""
    return union_all(
        raw_dfs[table.name]
        .selectExpr(
            *id_exprs, f"posexplode(array({names(table.columns)})) AS (place, value)"
        )
        .selectExpr(
            "* EXCEPT (place)",
            f"place + {_declared_columns(suite).index((table.name, table.key))} AS column_no",
        )
        for table in suite.tables
    )


def _value_counts(
    raw_dfs: Mapping[str, DataFrame], suite: Suite, **weights: str
) -> DataFrame:
    """Sum the weights per column and ``value``. A zero-weight null row preserves the columns of empty tables."""
    weighted_df = _unpivot_cells(
        raw_dfs,
        suite,
        *[f"CAST({weight} AS INT) AS {name}" for name, weight in weights.items()],
    )
    all_columns_df = values_frame(
        weighted_df.sparkSession,
        "column_no",
        list(range(len(_declared_columns(suite)))),
    )
    sums = aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in weights})
    return (
        union_all([weighted_df, all_columns_df])
        .groupBy("column_no", "value")
        .agg(*sums)
    )


def column_profile(raw_dfs: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Compute null, blank and distinct counts, length bounds and the most frequent value for each source column."""
    metrics = {
        "total_rows": "sum(copies)",
        "null_rows": "sum(if(value IS NULL, copies, 0))",
        "blank_rows": "sum(if(trim(value) = '', copies, 0))",
        "distinct_values": "count(value)",
        "min_length": "min(length(value))",
        "max_length": "max(length(value))",
        "top_value": "min_by(value, (-copies, value)) FILTER (WHERE value IS NOT NULL)",
        "top_rows": "max(if(value IS NULL, 0, copies))",
    }
    profile_df = (
        _value_counts(raw_dfs, suite, copies="1")
        .groupBy("column_no")
        .agg(*aliased_columns(**metrics))
    )
    return profile_df.selectExpr(*_column_name_exprs(suite), *metrics)


def shape_profile(raw_dfs: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return each source column's format patterns, such as ``9-9-9`` or ``$9.9``, with row share and an example."""
    shapes_df = (
        _value_counts(raw_dfs, suite, copies="1")
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{shape('value')} AS shape")
        .groupBy("column_no", "shape")
        .agg(*aliased_columns(row_count="sum(copies)", example="min(value)"))
    )
    # Referencing the example column keeps the aggregation identical on both join sides, so Spark runs it only once.
    non_null_count = "sum(row_count) FILTER (WHERE example IS NOT NULL)"
    return with_group_aggregates(
        shapes_df, "column_no", filled_rows=non_null_count
    ).selectExpr(
        *_column_name_exprs(suite),
        "shape",
        "row_count",
        "row_count / filled_rows AS row_share",
        "example",
    )


def infer_foreign_keys(
    raw_dfs: Mapping[str, DataFrame], suite: Suite, min_ratio: float = 0.9
) -> DataFrame:
    """Find candidate foreign keys: columns where at least ``min_ratio`` of the non-null rows match a parent column.

    A parent's uniqueness must also be at least ``min_ratio``. A single aggregation by value collects the parents
    that contain each value, which avoids pairwise joins between columns.
    """
    counts_df = _value_counts(raw_dfs, suite, copies="1").filter("value IS NOT NULL")
    counts_df = with_group_aggregates(
        counts_df,
        "column_no",
        filled_rows="sum(copies)",
        uniqueness="count(*) / sum(copies)",
    )
    # Window partitions stay small: each value has at most one row per declared column.
    parents_expr = f"collect_list(if(uniqueness >= {min_ratio}, column_no, NULL)) OVER (PARTITION BY value) AS parents"
    return (
        counts_df.selectExpr("*", parents_expr)
        .selectExpr(
            "column_no",
            "filled_rows",
            "copies",
            "explode(array_remove(parents, column_no)) AS parent_no",
        )
        .groupBy("column_no", "parent_no", "filled_rows")
        .agg(*aliased_columns(matched_rows="sum(copies)", matched_values="count(*)"))
        .filter(f"matched_rows >= {min_ratio} * filled_rows")
        .selectExpr(
            *_column_name_exprs(suite),
            *_column_name_exprs(suite, "parent_no", "parent_table", "parent_column"),
            "filled_rows",
            "matched_rows",
            "matched_values",
            "matched_rows / filled_rows AS coverage",
        )
    )


def suggest_rules(
    raw_dfs: Mapping[str, DataFrame],
    suite: Suite,
    test_from: datetime,
    min_support_pct: int = 2,
    min_coverage_pct: int = 95,
) -> DataFrame:
    """Infer each column's null tolerance and allowed values from loads before ``test_from``, and validate on the rest.

    Allowed values must each cover ``min_support_pct`` of the non-null rows and together cover ``min_coverage_pct``,
    so a list has at most ``100 / min_support_pct`` entries.
    """
    counts_df = _value_counts(
        raw_dfs,
        suite,
        trained=f"_loaded_at < {literal(test_from)}",
        tested=f"_loaded_at >= {literal(test_from)}",
    )
    totals = {
        "train_filled": "sum(if(value IS NULL, 0, trained))",
        "train_nulls": "sum(if(value IS NULL, trained, 0))",
        "test_rows": "sum(tested)",
        "test_nulls": "sum(if(value IS NULL, tested, 0))",
    }
    support_filter = f"FILTER (WHERE value IS NOT NULL AND trained > 0 AND 100 * trained >= {min_support_pct} * train_filled)"
    is_categorical = (
        f"100 * sum(trained) {support_filter} >= {min_coverage_pct} * train_filled"
    )
    train_rows = "greatest(train_filled + train_nulls, 1)"
    rule_aggs = aliased_columns(
        null_tolerance_pct=f"CAST((100 * train_nulls + {train_rows} - 1) DIV {train_rows} AS INT)",
        allowed_values=f"if({is_categorical}, sort_array(collect_list(value) {support_filter}), NULL)",
        test_outside=f"if({is_categorical}, test_rows - test_nulls - sum(tested) {support_filter}, 0)",
    )
    return (
        with_group_aggregates(counts_df, "column_no", **totals)
        .groupBy("column_no", *totals)
        .agg(*rule_aggs)
        .selectExpr(
            *_column_name_exprs(suite),
            "null_tolerance_pct",
            "allowed_values",
            "test_rows",
            "test_nulls",
            "test_outside",
            "test_outside = 0 AND 100 * test_nulls <= null_tolerance_pct * test_rows AS holds",
        )
    )


def to_rule_table(suggestions_df: DataFrame, suite: Suite) -> DataFrame:
    """Convert suggestions to rule table rows. Each column's two rule ids are stable across runs."""
    column_position = f"array_position({literal(_declared_columns(suite))}, array(table_name, column_name))"
    return (
        suggestions_df.selectExpr(
            "*", "posexplode(array('null_rate', 'in_domain')) AS (slot, kind)"
        )
        .filter("kind = 'null_rate' OR allowed_values IS NOT NULL")
        .selectExpr(
            f"2 * {column_position} + slot - 1 AS rule_id",
            "table_name",
            "column_name",
            "kind",
            "if(kind = 'null_rate', null_tolerance_pct / 100, NULL) AS threshold",
            "if(kind = 'in_domain', allowed_values, NULL) AS allowed_values",
            "CAST(NULL AS STRING) AS parent_table",
            "CAST(NULL AS STRING) AS parent_column",
            "true AS enabled",
        )
    )

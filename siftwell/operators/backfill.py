"""Backfill daily validation results without running a separate validation for each day.

Each rule is reduced to count deltas per load date. Cumulative sums over the dates then give every day's result, so
the backfill costs about one validation run regardless of the number of days.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftwell.functions.parsing import parse_time
from siftwell.functions.sql import literal, aliased_columns, names, quote, stack, struct
from siftwell.functions.times import age_seconds
from siftwell.model import Suite, Table
from siftwell.operators.checks import evaluate_rules
from siftwell.operators.curation import parent_keys
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup
from siftwell.operators.row_rules import flag_name, with_failure_flags
from siftwell.rules import ForeignKey, Fresh, RowRule, Unique

_LOAD_DATE = "CAST(_loaded_at AS DATE) AS load_date"


def results_by_load_date(
    raw_tables: Mapping[str, DataFrame], suite: Suite
) -> DataFrame:
    """Evaluate all rules as of each ``load_date``'s last load time (``clock``), on the rows loaded up to then."""
    as_of_times = (
        union_all(
            raw_tables[table.name].selectExpr(_LOAD_DATE, "_loaded_at")
            for table in suite.tables
        )
        .groupBy("load_date")
        .agg(*aliased_columns(clock="max(_loaded_at)"))
        .selectExpr(
            "*", f"explode({literal([rule.number for rule in suite.rules])}) AS rule_no"
        )
    )
    deltas = [
        _row_deltas(raw_tables[table.name], table)
        for table in suite.tables
        if table.rules
    ]
    deltas += [
        _duplicate_deltas(raw_tables[rule.table], rule)
        for rule in suite.rules
        if isinstance(rule, Unique)
    ]
    deltas += [
        _orphan_deltas(raw_tables, rule)
        for rule in suite.rules
        if isinstance(rule, ForeignKey)
    ]
    cumulative_window = "OVER (PARTITION BY rule_no ORDER BY load_date)"
    counts = (
        union_all([as_of_times, *deltas])
        .groupBy("rule_no", "load_date")
        .agg(
            *aliased_columns(
                clock="max(clock)",
                added="sum(added)",
                failing="sum(failing)",
                newest="max(newest)",
            )
        )
        .selectExpr(
            "rule_no",
            "load_date",
            "clock",
            f"coalesce(sum(added) {cumulative_window}, 0) AS total_rows",
            f"coalesce(sum(failing) {cumulative_window}, 0) AS failed_rows",
            f"{age_seconds(f'max(newest) {cumulative_window}', 'clock')} AS age_seconds",
        )
    )
    return evaluate_rules(counts, suite.rules, keep=["load_date", "clock"])


def _row_deltas(df: DataFrame, table: Table) -> DataFrame:
    """Return the added row count, row-level failure count and latest timestamp per rule and load date."""
    deltas = []
    for rule in table.rules:
        failed_count = (
            f"count_if({flag_name(rule)})" if isinstance(rule, RowRule) else "0L"
        )
        latest_ts = (
            f"max({parse_time(quote(rule.column), rule.formats)})"
            if isinstance(rule, Fresh)
            else "NULL"
        )
        deltas.append(
            struct(
                rule_no=str(rule.number),
                failing=failed_count,
                newest=f"CAST({latest_ts} AS TIMESTAMP_NTZ)",
            )
        )
    return (
        with_failure_flags(df.selectExpr("*", _LOAD_DATE), table.row_rules)
        .groupBy("load_date")
        .agg(*aliased_columns(added="count(*)", changes=f"array({', '.join(deltas)})"))
        .selectExpr("load_date", "added", "inline(changes)")
    )


def _duplicate_deltas(df: DataFrame, rule: Unique) -> DataFrame:
    """Return uniqueness failure deltas by load date.

    All rows for a key start failing once its second row is loaded. Each key's window has one row per load date.
    """
    return (
        df.selectExpr(*map(quote, rule.columns), _LOAD_DATE)
        .dropna()
        .groupBy(*rule.columns, "load_date")
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr(
            "*",
            f"sum(copies) OVER (PARTITION BY {names(rule.columns)} ORDER BY load_date) AS so_far",
        )
        .filter("so_far > 1")
        .selectExpr(
            f"{rule.number} AS rule_no",
            "load_date",
            "if(so_far - copies = 1, so_far, copies) AS failing",
        )
    )


def _orphan_deltas(
    raw_tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Return foreign key failure deltas: +1 when an orphan row is loaded and -1 when its parent arrives."""
    children = (
        raw_tables[foreign_key.table]
        .selectExpr(*map(quote, foreign_key.columns), _LOAD_DATE)
        .dropna()
    )
    parents = parent_keys(
        raw_tables[foreign_key.parent], foreign_key, _LOAD_DATE
    ).groupBy(*foreign_key.columns)
    increment = struct(load_date="load_date", failing="1L")
    decrement = struct(load_date="parent_date", failing="-1L")
    return (
        lookup(
            children,
            parents.agg(*aliased_columns(parent_date="min(load_date)")),
            foreign_key.columns,
            "left",
        )
        .filter("parent_date IS NULL OR load_date < parent_date")
        .selectExpr(f"{foreign_key.number} AS rule_no", stack([increment, decrement]))
        .filter("load_date IS NOT NULL")
    )

"""Table-level rule validation that produces one result row per rule, including rules that pass.

All row-level and freshness rules for a table run in a single aggregation. Uniqueness and foreign key rules share
one shuffle of key counts. It matches child and parent keys without a join, so hot keys are pre-aggregated map-side.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell import history
from siftwell.functions.numbers import basis_points
from siftwell.functions.parsing import as_time
from siftwell.functions.sql import literal, aliased_columns, quote, stack, struct
from siftwell.functions.times import DAY, age_seconds
from siftwell.operators.frames import empty_frame, union_all
from siftwell.operators.row_rules import flag_name, require_columns, with_failure_flags
from siftwell.rules import (
    BLOCKING_SEVERITIES,
    PASSED_SEVERITY,
    ForeignKey,
    Fresh,
    RowRule,
    Rule,
    Unique,
)
from siftwell.session import utc_now

RESULT_COLUMNS = tuple(field.split()[0] for field in history.RESULT_FIELDS.split(","))

IS_BLOCKING = f"NOT passed AND array_contains({literal(BLOCKING_SEVERITIES)}, severity)"
# Aggregate expression that derives the run status from its check results.
RUN_STATUS = f"CASE WHEN bool_or({IS_BLOCKING}) THEN 'failed' WHEN bool_or(NOT passed) THEN 'warning' ELSE 'passed' END"


def validate(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    as_of: datetime | None = None,
    tallies: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate each rule on its full table, string or typed, and return ``rule_no`` and the ``RESULT_COLUMNS``.

    To skip a table scan, pass precomputed ``aggregate_rule_metrics`` output for the same rules in ``tallies``.
    """
    if not rules:
        return empty_frame(
            SparkSession.active(), f"rule_no int, {history.RESULT_FIELDS}"
        )
    return evaluate_rules(
        count_failures(tables, rules, as_of or utc_now(), tallies or {}), rules
    )


def count_failures(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    as_of: datetime,
    tallies: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``total_rows`` and ``failed_rows`` per ``rule_no``, plus ``age_seconds`` for freshness rules."""
    if len({rule.number for rule in rules}) < len(rules):
        raise ValueError("each rule needs its own number")
    rules_by_table = defaultdict(list)
    rules_by_key_type = defaultdict(list)
    for rule in rules:
        require_columns(tables[rule.table], rule.table, rule.columns)
        rules_by_table[rule.table].append(rule)
        if isinstance(rule, ForeignKey):
            require_columns(tables[rule.parent], rule.parent, rule.parent_columns)
        if isinstance(rule, Unique | ForeignKey):
            dtypes = dict(tables[rule.table].dtypes)
            rules_by_key_type[tuple(dtypes[column] for column in rule.columns)].append(
                rule
            )

    counts_df = union_all(
        _unpivot_rule_metrics(
            (
                tallies[name]
                if name in tallies
                else aggregate_rule_metrics(tables[name], group)
            ),
            group,
            as_of,
        )
        for name, group in rules_by_table.items()
    )
    if not rules_by_key_type:
        return counts_df
    key_failure_dfs = [
        _count_key_failures(tables, group) for group in rules_by_key_type.values()
    ]
    return (
        union_all([counts_df, *key_failure_dfs])
        .groupBy("rule_no")
        .agg(
            *aliased_columns(
                total_rows="max(total_rows)",
                failed_rows="sum(failed_rows)",
                age_seconds="max(age_seconds)",
            )
        )
    )


def aggregate_rule_metrics(
    df: DataFrame, rules: Sequence[Rule], **group_exprs: str
) -> DataFrame:
    """Compute ``total_rows`` and the row-level and freshness rule metrics in one scan, grouped by ``group_exprs``."""
    dtypes = dict(df.dtypes)
    agg_exprs = {"total_rows": "count(*)"}
    for i, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            agg_exprs[f"failed_{i}"] = f"count_if({flag_name(rule)})"
        elif isinstance(rule, Fresh):
            agg_exprs[f"newest_{i}"] = f"max(_time_{i})"
            time_expr = as_time(quote(rule.column), dtypes[rule.column], rule.formats)
            df = df.selectExpr("*", f"{time_expr} AS _time_{i}")
    flagged_df = with_failure_flags(
        df, [rule for rule in rules if isinstance(rule, RowRule)]
    )
    return (
        flagged_df.select("*", *aliased_columns(**group_exprs))
        .groupBy(*group_exprs)
        .agg(*aliased_columns(**agg_exprs))
    )


def _unpivot_rule_metrics(
    metrics_df: DataFrame, rules: Sequence[Rule], as_of: datetime
) -> DataFrame:
    """Unpivot a table's aggregated metrics to one row per rule. Key rules only get the total row count here."""
    rule_structs = [
        struct(
            rule_no=literal(rule.number),
            total_rows="coalesce(sum(total_rows), 0)",
            failed_rows=(
                f"coalesce(sum(failed_{i}), 0)" if isinstance(rule, RowRule) else "0L"
            ),
            newest=(
                f"max(newest_{i})"
                if isinstance(rule, Fresh)
                else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
        )
        for i, rule in enumerate(rules)
    ]
    age_expr = f"{age_seconds('newest', literal(as_of))} AS age_seconds"
    return metrics_df.selectExpr(stack(rule_structs)).selectExpr(
        "rule_no", "total_rows", "failed_rows", age_expr
    )


def _count_key_failures(
    tables: Mapping[str, DataFrame], rules: Sequence[Unique | ForeignKey]
) -> DataFrame:
    """Return ``rule_no`` and ``failed_rows`` per duplicate or orphan key. All rules must have the same key types."""
    key_aliases = [f"part_{i}" for i in range(len(rules[0].columns))]

    def build_key_struct(rule: Rule, columns: Sequence[str], is_parent: bool) -> str:
        key_fields = dict(zip(key_aliases, map(quote, columns), strict=True))
        return struct(
            rule_no=literal(rule.number), **key_fields, is_parent=literal(is_parent)
        )

    # Extract all of a table's keys in a single scan.
    structs_by_table = defaultdict(list)
    for rule in rules:
        structs_by_table[rule.table].append(build_key_struct(rule, rule.columns, False))
        if isinstance(rule, ForeignKey):
            structs_by_table[rule.parent].append(
                build_key_struct(rule, rule.parent_columns, True)
            )
    key_dfs = [
        tables[name].selectExpr(stack(key_structs))
        for name, key_structs in structs_by_table.items()
    ]
    # Without a parent row, a unique key may occur once and a foreign key not at all.
    max_occurrences = ", ".join(
        f"{rule.number}, {int(isinstance(rule, Unique))}" for rule in rules
    )
    return (
        union_all(key_dfs)
        .filter(" AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases))
        .groupBy("rule_no", *key_aliases)
        .agg(*aliased_columns(failed_rows="count(*)", has_parent="bool_or(is_parent)"))
        .filter(f"NOT has_parent AND failed_rows > map({max_occurrences})[rule_no]")
        .selectExpr("rule_no", "failed_rows")
    )


def evaluate_rules(
    counts_df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert ``count_failures`` output to check results with pass/fail status, failure rate, severity and message."""
    rule_map_entries = ", ".join(
        f"{rule.number}, {_describe_rule(rule)}" for rule in rules
    )
    failure_bps = basis_points("failed_rows", "total_rows")
    passed_expr = f"""CASE
        WHEN rule.by_age THEN coalesce(CAST(age_seconds AS DOUBLE) / {DAY} <= rule.threshold, false)
        ELSE coalesce(try_divide(failed_rows, total_rows), 0) <= rule.threshold END"""
    message_expr = f"""CASE
        WHEN rule.by_age AND age_seconds IS NULL THEN 'no valid ' || rule.column_name || ' values found'
        ELSE format_string(rule.message, failed_rows, total_rows,
                           CAST({failure_bps} * 0.01 AS STRING), CAST(round(age_seconds / {DAY}, 1) AS STRING)) END"""
    return (
        counts_df.selectExpr("*", f"map({rule_map_entries})[rule_no] AS rule")
        .selectExpr("*", f"{passed_expr} AS passed")
        .selectExpr(
            "* EXCEPT (failed_rows)",
            "if(rule.by_age AND NOT passed, total_rows, failed_rows) AS failed_rows",
        )
        .selectExpr(
            *keep,
            "rule_no",
            "rule.table_name",
            "rule.column_name",
            "rule.dimension",
            "rule.check_name",
            "passed",
            "total_rows",
            "failed_rows",
            f"{failure_bps} / 10000 AS failure_rate",
            "rule.threshold",
            f"if(passed, '{PASSED_SEVERITY}', rule.severity) AS severity",
            f"{message_expr} AS message",
        )
    )


def _describe_rule(rule: Rule) -> str:
    """Build a SQL struct of the rule's metadata, with its message as a ``format_string`` template."""
    template = rule.message.replace("%", "%%")
    for position, placeholder in enumerate(
        ("<failed>", "<total>", "<percent>", "<days>"), start=1
    ):
        template = template.replace(placeholder, f"%{position}$s")
    return struct(
        table_name=literal(rule.table),
        column_name=literal(",".join(rule.columns)),
        dimension=literal(rule.dimension),
        check_name=literal(rule.check_name),
        threshold=literal(float(rule.threshold)),
        severity=literal(rule.severity),
        message=literal(template),
        by_age=literal(isinstance(rule, Fresh)),
    )


def run_status(results_df: DataFrame) -> DataFrame:
    """Summarize a run in one row: ``status`` is failed for blocking failures, warning for others, otherwise passed."""
    return results_df.selectExpr(
        f"{RUN_STATUS} AS status",
        "count(*) AS checks",
        "count_if(NOT passed) AS failed_checks",
    )


def table_metrics(results_df: DataFrame) -> DataFrame:
    """Return two metric rows per validated table: row count and check failure rate."""
    metrics = {
        history.ROW_COUNT: "CAST(max(total_rows) AS DOUBLE)",
        history.CHECK_FAILURE_RATE: "count_if(NOT passed) / count(*)",
    }
    unpivot_expr = stack(
        struct(metric_name=literal(name), metric_value=name) for name in metrics
    )
    return (
        results_df.groupBy("table_name")
        .agg(*aliased_columns(**metrics))
        .selectExpr("table_name", unpivot_expr)
    )

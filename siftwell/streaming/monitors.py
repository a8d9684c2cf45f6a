"""Streaming jobs that keep check results, daily volumes and feed gaps up to date.

Counts are aggregated in Spark's state store, so batches read only earlier aggregates and never rescan earlier rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from siftwell.functions.sql import literal, aliased_columns, names, quote, stack, struct
from siftwell.model import Field, Table
from siftwell.operators.checks import evaluate_rules
from siftwell.operators.frames import union_all, values_frame
from siftwell.operators.row_rules import flag_name, with_failure_flags
from siftwell.operators.timeliness import activity_spans, find_feed_gaps
from siftwell.operators.volume import daily_counts, with_z_scores
from siftwell.rules import Unique
from siftwell.sources.warehouse import Warehouse
from siftwell.streaming.batches import for_each_batch


def check_stream(
    warehouse: Warehouse, table: Table, raw_df: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain the cumulative results of a table's row and uniqueness rules in the ``output`` table.

    Each batch contains its own rows plus the running count of each of their keys from the state store. That is
    enough to update the stored totals incrementally, so the cost of a batch does not grow with history.
    """
    markers_df = _marks(raw_df, table)
    key_counts_df = (
        markers_df.filter("unique_rule IS NOT NULL")
        .groupBy("unique_rule", "key")
        .agg(*aliased_columns(copies="count(*)"))
    )

    def update_results(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.notes(output).get("batch_id") == batch_id:
            # The totals already include this batch, but the state store only commits once the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        totals_df = warehouse.read(
            output, "rule_no int, total_rows bigint, failed_rows bigint"
        )
        warehouse.replace(
            output,
            _compute_cumulative_results(totals_df, batch_df, table),
            {"batch_id": batch_id},
        )

    return for_each_batch(
        union_all([key_counts_df, markers_df]),
        warehouse,
        output,
        update_results,
        mode="update",
    )


def _marks(raw_df: DataFrame, table: Table) -> DataFrame:
    """Emit each row's ``key`` per ``unique_rule``, plus a null-rule marker listing the row rule numbers it fails."""
    failed_rules_sql = (
        ", ".join(
            f"if({flag_name(rule)}, '{rule.number}', NULL)" for rule in table.row_rules
        )
        or "NULL"
    )
    markers = [
        struct(
            unique_rule="CAST(NULL AS INT)", key=f"concat_ws(',', {failed_rules_sql})"
        )
    ]
    for rule in table.rules:
        if isinstance(rule, Unique):
            all_not_null = " AND ".join(
                f"{quote(column)} IS NOT NULL" for column in rule.columns
            )
            key_expr = (
                names(rule.columns)
                if len(rule.columns) == 1
                else f"to_json(array({names(rule.columns)}))"
            )
            markers.append(
                struct(
                    unique_rule=str(rule.number),
                    key=f"if({all_not_null}, {key_expr}, NULL)",
                )
            )
    return (
        with_failure_flags(raw_df, table.row_rules)
        .selectExpr(stack(markers))
        .filter("key IS NOT NULL")
    )


def _compute_cumulative_results(
    totals_df: DataFrame, batch_df: DataFrame, table: Table
) -> DataFrame:
    """Evaluate the rules on the previous totals plus the batch. A duplicate key also fails its first occurrence."""
    changes_df = batch_df.groupBy("unique_rule", "key").agg(
        *aliased_columns(copies="max(copies)", added="count_if(copies IS NULL)")
    )
    rule_numbers = [rule.number for rule in table.own_rules]
    failed_rows_expr = """CASE WHEN unique_rule IS NOT NULL THEN if(copies > 1, added + int(copies - added = 1), 0)
                     WHEN array_contains(split(key, ','), CAST(rule_no AS STRING)) THEN added END"""
    increments_df = changes_df.selectExpr(
        "*",
        f"explode(if(unique_rule IS NULL, {literal(rule_numbers)}, array(unique_rule))) AS rule_no",
    ).selectExpr(
        "rule_no",
        "if(unique_rule IS NULL, added, 0) AS total_rows",
        f"{failed_rows_expr} AS failed_rows",
    )
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in ("total_rows", "failed_rows")
    }
    all_rules_df = values_frame(batch_df.sparkSession, "rule_no", rule_numbers)
    counts_df = (
        union_all([totals_df, all_rules_df, increments_df])
        .groupBy("rule_no")
        .agg(*aliased_columns(**sum_exprs))
    )
    return evaluate_rules(
        counts_df.selectExpr("*", "CAST(NULL AS BIGINT) AS age_seconds"),
        table.own_rules,
    )


def volume_stream(
    warehouse: Warehouse, df: DataFrame, time_field: Field, output: str
) -> DataStreamWriter:
    """Maintain daily row counts in ``<output>_counts``, and expected ranges and anomaly flags in ``output``."""
    count_table = f"{output}_counts"

    def update_volumes(updates_df: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so the greater of the stored and updated counts is the current one.
        combined_df = warehouse.read(count_table, updates_df.schema).unionByName(
            updates_df
        )
        counts_df = warehouse.replace(
            count_table,
            combined_df.groupBy("event_day").agg(
                *aliased_columns(row_count="max(row_count)")
            ),
        )
        flagged_df = with_z_scores(counts_df).select(
            "event_day", "row_count", "expected_low", "expected_high", "is_anomaly"
        )
        warehouse.replace(output, flagged_df)

    daily_counts_df = daily_counts(df, time_field.name, formats=time_field.formats)
    return for_each_batch(
        daily_counts_df, warehouse, output, update_volumes, mode="update"
    )


def gap_stream(
    warehouse: Warehouse,
    df: DataFrame,
    feed_columns: Sequence[str],
    time_column: str,
    gap_seconds: int,
    output: str,
) -> DataStreamWriter:
    """Maintain each feed's gaps longer than ``gap_seconds`` in ``output``. Late rows shorten, split or remove gaps."""

    def update_gaps(spans_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(output, find_feed_gaps(spans_df, feed_columns, gap_seconds))

    return for_each_batch(
        activity_spans(df, feed_columns, time_column, gap_seconds),
        warehouse,
        output,
        update_gaps,
        mode="complete",
    )

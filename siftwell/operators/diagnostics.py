"""Identify the values and keys that cause check failures, so they can be fixed at the source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siftwell.functions.csv_text import split_fields
from siftwell.functions.parsing import decimal_places
from siftwell.functions.sql import (
    labels_where,
    literal,
    aliased_columns,
    names,
    quote,
    stack,
    struct,
)
from siftwell.functions.text import fold
from siftwell.model import LOAD_ORDER, Suite, Table
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup, with_reliable_size_estimate
from siftwell.operators.row_rules import flag_name, with_failure_flags, with_validity
from siftwell.rules import ForeignKey

_LOAD_TIME_AGGREGATES = {
    "first_loaded_at": "min(_loaded_at)",
    "last_loaded_at": "max(_loaded_at)",
}


def top_failing_values(
    raw_tables: Mapping[str, DataFrame], suite: Suite, top_n: int = 10
) -> DataFrame:
    """Return the most frequent failing values per validity rule, with their first and last load times."""
    failure_dfs = []
    for table in suite.tables:
        if rules := [rule for rule in table.row_rules if rule.dimension == "validity"]:
            rule_structs = [
                struct(
                    rule_no=str(r.number),
                    failing_value=quote(r.column),
                    fails=flag_name(r),
                )
                for r in rules
            ]
            flagged_df = with_failure_flags(raw_tables[table.name], rules).filter(
                " OR ".join(map(flag_name, rules))
            )
            failure_dfs.append(
                flagged_df.selectExpr("_loaded_at", stack(rule_structs)).filter("fails")
            )
    rank_expr = "row_number() OVER (PARTITION BY rule_no ORDER BY row_count DESC, failing_value) AS value_rank"
    return (
        union_all(failure_dfs)
        .groupBy("rule_no", "failing_value")
        .agg(*aliased_columns(row_count="count(*)", **_LOAD_TIME_AGGREGATES))
        .selectExpr(
            "rule_no", rank_expr, "failing_value", "row_count", *_LOAD_TIME_AGGREGATES
        )
        .filter(f"value_rank <= {top_n}")
    )


def count_rows_per_key(
    tables: Mapping[str, DataFrame],
    fk: ForeignKey,
    *child_columns: str,
    **extra_aggs: str,
) -> DataFrame:
    """Count ``child_rows`` and ``parent_rows`` per ``key_value`` on either side of a single-column foreign key.

    ``extra_aggs`` adds aggregates over ``child_columns``. Both sides are counted in one aggregation, without a join.
    """
    child_df = tables[fk.table].selectExpr(
        f"{quote(fk.column)} AS key_value", "true AS is_child", *child_columns
    )
    parent_df = tables[fk.parent].selectExpr(
        f"{quote(fk.parent_column)} AS key_value", "false AS is_child"
    )
    agg_exprs = aliased_columns(
        child_rows="count_if(is_child)",
        parent_rows="count_if(NOT is_child)",
        **extra_aggs,
    )
    return union_all([child_df, parent_df]).groupBy("key_value").agg(*agg_exprs)


def orphan_keys(raw_tables: Mapping[str, DataFrame], fk: ForeignKey) -> DataFrame:
    """Return orphan keys, each with a ``likely_parent`` that differs only in case or padding, if one exists."""
    orphans_df = (
        count_rows_per_key(raw_tables, fk, "_loaded_at", **_LOAD_TIME_AGGREGATES)
        .filter("key_value IS NOT NULL AND parent_rows = 0")
        .selectExpr(
            f"{fold('key_value')} AS folded",
            "key_value",
            "child_rows AS orphan_rows",
            *_LOAD_TIME_AGGREGATES,
        )
    )
    parent_key = quote(fk.parent_column)
    normalized_parents_df = (
        raw_tables[fk.parent]
        .selectExpr(f"{fold(parent_key)} AS folded", parent_key)
        .groupBy("folded")
        .agg(*aliased_columns(likely_parent=f"min({parent_key})"))
    )
    return orphans_df.join(normalized_parents_df, "folded", "left").drop("folded")


def foreign_key_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Audit each foreign key in both directions, counting orphan child rows and parents with no children."""
    is_orphan = "key_value IS NOT NULL AND parent_rows = 0"
    return union_all(
        count_rows_per_key(tables, fk).selectExpr(
            f"{literal(fk.column)} AS child_column",
            "coalesce(sum(child_rows), 0) AS total_rows",
            "coalesce(sum(child_rows) FILTER (WHERE key_value IS NULL), 0) AS null_rows",
            f"coalesce(sum(child_rows) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
            "coalesce(sum(parent_rows) FILTER (WHERE key_value IS NULL OR child_rows = 0), 0) AS childless_parents",
            f"count_if({is_orphan}) = 0 AS passed",
        )
        for fk in foreign_keys
    )


def key_conflicts(raw_df: DataFrame, table: Table) -> DataFrame:
    """Report each duplicate key's row count, distinct version count, conflicting columns and retained row."""
    duplicate_keys_df = with_reliable_size_estimate(
        raw_df.groupBy(table.key).count().filter("`count` > 1").drop("count")
    )
    valid_load_order = f"if(is_valid, ({names(LOAD_ORDER)}), NULL)"
    conflict_conditions = {
        column: f"min({quote(column)}) != max({quote(column)}) OR count({quote(column)}) NOT IN (0, count(*))"
        for column in table.columns[1:]
    }
    agg_exprs = aliased_columns(
        copies="sum(_copies)",
        versions="count(*)",
        differing_columns=labels_where(conflict_conditions),
        kept_seq="min(_first_valid)._seq",
    )
    return (
        with_validity(lookup(raw_df, duplicate_keys_df, [table.key]), table)
        .groupBy(*table.columns)
        .agg(
            *aliased_columns(
                _copies="count(*)", _first_valid=f"min({valid_load_order})"
            )
        )
        .groupBy(table.key)
        .agg(*agg_exprs)
        .withColumnRenamed(table.key, "business_key")
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates across the given columns, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS total_rows",
            "count(*) AS distinct_rows",
            "coalesce(sum(_copies) FILTER (WHERE _copies > 1), 0) AS failed_rows",
            "coalesce(max(_copies), 0) AS most_copies",
            "count_if(_copies > 1) = 0 AS passed",
        )
    )


def cast_losses(valid_df: DataFrame, table: Table) -> DataFrame:
    """Find numeric values in valid raw rows that are rounded, become zero or overflow when cast."""
    schema = StructType.fromDDL(table.curated_schema)
    numeric_structs = [
        struct(
            column_name=literal(field.name),
            raw_value=quote(field.name),
            curated_value=table.parsed_when_valid(field),
            places=str(getattr(schema[field.name].dataType, "scale", 0)),
        )
        for field in table.fields
        if field.type.startswith("decimal") or field.type.endswith("int")
    ]
    # Most values have no exponent or excess decimal places, and checking that is much cheaper than exact parsing.
    may_exceed_scale = """(contains(raw_value, 'e') OR contains(raw_value, 'E')
                  OR instr(raw_value, '.') BETWEEN 1 AND length(raw_value) - places - 1)"""
    is_lossy = f"curated_value IS NULL OR {may_exceed_scale} AND {decimal_places('raw_value')} > places"
    loss_expr = "CASE WHEN curated_value IS NULL THEN 'overflow' WHEN curated_value = 0 THEN 'zeroed' ELSE 'rounded' END"
    return (
        valid_df.selectExpr(
            f"{quote(table.key)} AS business_key", stack(numeric_structs)
        )
        .filter(f"raw_value IS NOT NULL AND ({is_lossy})")
        .selectExpr("* EXCEPT (places)", f"{loss_expr} AS loss")
    )


def find_missing_export_keys(
    curated_df: DataFrame,
    export_df: DataFrame,
    rejected_df: DataFrame,
    table: Table,
    delimiter: str,
) -> DataFrame:
    """Return curated keys that have no valid row in a newer export, with the reason in ``finding``.

    It is ``now_invalid`` if the key has only invalid rows, ``rejected`` if it appears only in rejected files or
    records, and ``absent`` otherwise. Column positions in rejected records are unreliable, so every field is searched.
    """
    fields_expr = f"explode({split_fields('rejected_text', delimiter)}) AS field"
    rejected_fields_df = rejected_df.filter(
        f"table_name = {literal(table.name)}"
    ).selectExpr(fields_expr)
    key = quote(table.key)
    received_df = union_all(
        [
            with_validity(export_df, table),
            rejected_fields_df.selectExpr(f"""btrim(field, '"') AS {key}"""),
        ]
    )
    finding_expr = "CASE bool_or(is_valid) WHEN true THEN 'confirmed' WHEN false THEN 'now_invalid' ELSE 'rejected' END"
    return (
        curated_df.select(table.key)
        .join(
            received_df.groupBy(table.key).agg(*aliased_columns(finding=finding_expr)),
            table.key,
            "left",
        )
        .selectExpr(f"{key} AS business_key", "coalesce(finding, 'absent') AS finding")
        .filter("finding != 'confirmed'")
    )

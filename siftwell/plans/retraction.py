"""Roll back a single bad load without rebuilding the curated layer."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, quote
from siftwell.model import Suite, Table
from siftwell.operators.curation import (
    cast_valid_rows,
    filter_orphan_rows,
    deduplicate_keep_first,
    with_parents_found,
)
from siftwell.operators.frames import union_all, union_labelled
from siftwell.operators.joins import lookup, prefilter_by_keys
from siftwell.operators.row_rules import valid_rows
from siftwell.plans.curation import read_curated_parents, group_by_dependency_level
from siftwell.plans.merge import delete_and_insert_rows
from siftwell.session import run_in_parallel, materialize
from siftwell.sources.warehouse import Warehouse


def retract_load(warehouse: Warehouse, suite: Suite, loaded_at: datetime) -> DataFrame:
    """Delete a load from the raw tables and update the curated tables to match a full rebuild without it.

    Only the keys in the load and their child rows are recomputed. The result lists each key whose curated row was
    ``deleted``, ``inserted`` or ``replaced``, with its old and new source ``_seq``. Raw rows are deleted last, so an
    interrupted job can be retried. Retracting an unknown or already retracted load is a no-op.
    """
    load_predicate = f"_loaded_at <=> {literal(loaded_at)}"
    affected: dict[str, DataFrame] = {}
    changes: dict[str, DataFrame] = {}

    def update_curated_table(table: Table) -> None:
        affected[table.name] = materialize(
            _affected_rows(
                warehouse.read(table.raw_name), table, load_predicate, affected
            )
        )
        changes[table.name] = _recurate(
            warehouse, suite, table, affected[table.name], load_predicate
        )

    def delete_raw_rows(table: Table) -> None:
        if labels := warehouse.parts_holding(
            table.raw_name, lambda df: df.filter(load_predicate)
        ):
            remaining_df = warehouse.read(table.raw_name, labels=labels).filter(
                f"NOT ({load_predicate})"
            )
            warehouse.append(table.raw_name, remaining_df, instead_of=labels)

    for tables in group_by_dependency_level(suite.tables):
        run_in_parallel(
            warehouse.spark, [partial(update_curated_table, table) for table in tables]
        )
    run_in_parallel(
        warehouse.spark, [partial(delete_raw_rows, table) for table in suite.tables]
    )
    return union_labelled(changes)


def _affected_rows(
    raw_df: DataFrame,
    table: Table,
    load_predicate: str,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return all valid rows for keys that appear in the load or reference an affected parent."""
    matched_df = union_all(
        [
            raw_df.filter(load_predicate),
            *(filter_orphan_rows(raw_df, [fk], parents) for fk in table.foreign_keys),
        ]
    )
    keys_df = materialize(matched_df.selectExpr(quote(table.key)).distinct())
    return valid_rows(lookup(raw_df, keys_df, [table.key], "left_semi"), table)


def _recurate(
    warehouse: Warehouse,
    suite: Suite,
    table: Table,
    affected_df: DataFrame,
    load_predicate: str,
) -> DataFrame:
    key = quote(table.key)
    stored_keys_df = prefilter_by_keys(
        warehouse.read(table.curated_name).selectExpr(key), affected_df, table.key
    )
    before_df = deduplicate_keep_first(affected_df, table).join(
        stored_keys_df, table.key, "left_semi"
    )
    remaining_df = deduplicate_keep_first(
        affected_df.filter(f"NOT ({load_predicate})"), table
    )
    parents = read_curated_parents(warehouse, suite, table)
    fk_checked_df = materialize(
        with_parents_found(remaining_df, table.foreign_keys, parents, affected_df)
    )
    after_df = fk_checked_df.filter("has_parents")
    if not affected_df.isEmpty():
        delete_and_insert_rows(
            warehouse,
            table.curated_name,
            table.key,
            affected_df,
            cast_valid_rows(after_df, table),
        )
        if table.foreign_keys:
            orphans_df = cast_valid_rows(fk_checked_df.filter("NOT has_parents"), table)
            delete_and_insert_rows(
                warehouse, table.waiting_name, table.key, affected_df, orphans_df
            )

    action = "CASE WHEN new_seq IS NULL THEN 'deleted' WHEN old_seq IS NULL THEN 'inserted' ELSE 'replaced' END"
    return (
        before_df.selectExpr(f"{key} AS business_key", "_seq AS old_seq")
        .join(
            after_df.selectExpr(f"{key} AS business_key", "_seq AS new_seq"),
            "business_key",
            "full",
        )
        .filter("NOT (old_seq <=> new_seq)")
        .selectExpr("business_key", f"{action} AS action", "old_seq", "new_seq")
    )

"""Incremental updates of curated tables from newly loaded rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from siftwell.functions.sql import quote
from siftwell.model import Suite, Table
from siftwell.operators.curation import (
    cast_columns,
    cast_valid_rows,
    filter_orphan_rows,
    deduplicate_keep_first,
    with_parents_found,
)
from siftwell.operators.frames import single_row_frame, union_all
from siftwell.operators.joins import prefilter_by_keys
from siftwell.operators.row_rules import valid_rows
from siftwell.plans.curation import read_curated_parents, group_by_dependency_level
from siftwell.session import run_in_parallel, materialize, scratch_scope
from siftwell.sources.warehouse import Warehouse

COMPLETED_INCREMENTS = "done_increments"

_SEARCHED_PARENTS = "searched_parents"


def apply_increment(
    warehouse: Warehouse,
    suite: Suite,
    increment: int,
    new_rows: Mapping[str, DataFrame],
) -> bool:
    """Merge one increment of raw rows into the curated tables, parents first. Return False if already applied.

    If increments are applied in load order, including after a full build, the result matches a full rebuild.
    """
    label = f"increment-{increment}"
    if label in warehouse.parts(COMPLETED_INCREMENTS):
        return False
    for tables in group_by_dependency_level(suite.tables):
        run_in_parallel(
            warehouse.spark,
            [
                partial(admit, warehouse, suite, t, new_rows[t.name], increment)
                for t in tables
            ],
        )
    warehouse.append(
        COMPLETED_INCREMENTS,
        single_row_frame(warehouse.spark, f"{increment} AS increment"),
        label,
    )
    return True


@scratch_scope()
def admit(
    warehouse: Warehouse,
    suite: Suite,
    table: Table,
    new_rows: DataFrame,
    increment: int,
) -> None:
    """Insert raw rows with new keys into the curated table, adding ``arrived_in`` and ``admitted_in`` columns.

    The first valid row for a key is never updated. Rows without a curated parent go to ``waiting_<table>``, which is
    append-only here and is rechecked only against new parent keys. Existing keys are skipped, so the call is
    idempotent: retrying after a failure at any point neither loses nor duplicates rows.
    """
    waiting_schema = f"{table.curated_schema}, arrived_in int"
    curated_df = warehouse.read(table.curated_name, table.curated_schema)
    waiting_df = warehouse.read(table.waiting_name, waiting_schema)
    deduped_df = cast_valid_rows(
        deduplicate_keep_first(valid_rows(new_rows, table), table),
        table,
        f"{increment} AS arrived_in",
    )
    inserts_df = _exclude_existing_keys(
        deduped_df, union_all([curated_df, waiting_df]), table, new_rows
    )
    output_columns = [
        *map(quote, table.columns),
        "arrived_in",
        f"{increment} AS admitted_in",
    ]
    if not table.foreign_keys:
        warehouse.append(table.curated_name, inserts_df.selectExpr(*output_columns))
        return

    candidates_df = inserts_df.selectExpr("*", "true AS is_new")
    parent_parts = {
        fk.parent: warehouse.parts(suite[fk.parent].curated_name)
        for fk in table.foreign_keys
    }
    searched_folders = set(
        warehouse.notes(table.waiting_name).get(_SEARCHED_PARENTS, ())
    )
    matched_dfs = []
    for fk in table.foreign_keys:
        if labels := [
            label
            for label, folder in parent_parts[fk.parent].items()
            if folder not in searched_folders
        ]:
            new_parents_df = warehouse.read(
                suite[fk.parent].curated_name, labels=labels
            )
            matched_dfs.append(
                filter_orphan_rows(waiting_df, [fk], {fk.parent: new_parents_df})
            )
    if matched_dfs:
        retry_df = materialize(union_all(matched_dfs).distinct())
        candidates_df = union_all(
            [
                candidates_df,
                _exclude_existing_keys(retry_df, curated_df, table, retry_df),
            ]
        )
        new_rows = union_all([cast_columns(new_rows, table), retry_df])

    parents = read_curated_parents(warehouse, suite, table)
    fk_checked_df = materialize(
        with_parents_found(candidates_df, table.foreign_keys, parents, new_rows)
    )
    warehouse.append(
        table.curated_name,
        fk_checked_df.filter("has_parents").selectExpr(*output_columns),
    )
    orphans_df = fk_checked_df.filter("is_new AND NOT has_parents").drop(
        "is_new", "has_parents"
    )
    searched_folders = [
        folder for parts in parent_parts.values() for folder in parts.values()
    ]
    warehouse.append(
        table.waiting_name, orphans_df, notes={_SEARCHED_PARENTS: searched_folders}
    )


def get_waiting_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows of ``waiting_<table>`` whose keys are not yet in the curated table."""
    waiting_df = warehouse.read(
        table.waiting_name, f"{table.curated_schema}, arrived_in int"
    )
    return _exclude_existing_keys(
        waiting_df,
        warehouse.read(table.curated_name, table.curated_schema),
        table,
        waiting_df,
    )


def prune_waiting_tables(warehouse: Warehouse, suite: Suite) -> None:
    """Rewrite each waiting table that has multiple parts, dropping rows that have since been curated."""
    for table in suite.tables:
        if len(warehouse.parts(table.waiting_name)) > 1:
            warehouse.replace(
                table.waiting_name,
                get_waiting_rows(warehouse, table),
                warehouse.notes(table.waiting_name),
            )


def _exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, table: Table, size_reference_df: DataFrame
) -> DataFrame:
    """Anti-join against the existing keys. Both sides have at most two rows per key, so the join cannot be skewed."""
    return df.join(
        prefilter_by_keys(
            existing_df.selectExpr(quote(table.key)), size_reference_df, table.key
        ),
        table.key,
        "left_anti",
    )

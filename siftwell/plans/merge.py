"""Upsert a newer export into the curated tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from siftwell.functions.sql import labels_where, names, quote
from siftwell.model import Suite, Table
from siftwell.operators.curation import (
    cast_columns,
    cast_valid_rows,
    deduplicate_keep_first,
    with_parents_found,
)
from siftwell.operators.frames import union_all, union_labelled
from siftwell.operators.joins import (
    fits_broadcast,
    with_reliable_size_estimate,
    prefilter_by_keys,
)
from siftwell.operators.row_rules import invalid_rows, valid_rows
from siftwell.operators.sieve import sieve_of_keys, sift
from siftwell.plans.curation import read_curated_parents, group_by_dependency_level
from siftwell.session import run_in_parallel, scratch_scope
from siftwell.sources.warehouse import Warehouse


def merge_export(
    warehouse: Warehouse, suite: Suite, export: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert raw export tables into the curated tables, parents first, and return each key's ``action``.

    The first valid record for each key is inserted, applied as a full-row update, left unchanged, or rejected for a
    missing parent. Rows absent from the export are retained. These records, including rejected ones, are written to
    ``merged_<table>`` with their action, and invalid records go to ``unmerged_<table>``. The upsert is idempotent.
    """
    for tables in group_by_dependency_level(suite.tables):
        merge_tasks = [
            partial(_merge_table, warehouse, suite, table, export[table.name])
            for table in tables
        ]
        quarantine_tasks = [
            partial(
                warehouse.replace, f"unmerged_{t.name}", invalid_rows(export[t.name], t)
            )
            for t in tables
        ]
        run_in_parallel(warehouse.spark, [*merge_tasks, *quarantine_tasks])
    return union_labelled(
        {
            table.name: warehouse.read(f"merged_{table.name}").selectExpr(
                f"{quote(table.key)} AS business_key", "action", "changed_columns"
            )
            for table in suite.tables
        }
    )


@scratch_scope()
def _merge_table(
    warehouse: Warehouse, suite: Suite, table: Table, records: DataFrame
) -> None:
    """Write the merge action for each key first, then apply any inserts and updates."""
    target_df = warehouse.read(table.curated_name, table.curated_schema)
    source_df = cast_valid_rows(
        deduplicate_keep_first(valid_rows(records, table), table), table
    )
    stored_df = target_df.selectExpr(
        quote(table.key), f"struct({names(table.columns)}) AS stored"
    )
    changed_columns = labels_where(
        {
            c: f"stored IS NOT NULL AND NOT ({quote(c)} <=> stored.{quote(c)})"
            for c in table.columns
        }
    )
    joined_df = source_df.join(
        _prefilter_stored_rows(stored_df, records, table), table.key, "left"
    ).selectExpr(
        *map(quote, table.columns),
        "stored IS NULL AS _is_new",
        f"{changed_columns} AS _changed",
    )
    fk_checked_df = with_parents_found(
        joined_df,
        table.foreign_keys,
        read_curated_parents(warehouse, suite, table),
        records,
    )
    action = """CASE WHEN NOT has_parents THEN 'rejected' WHEN _is_new THEN 'inserted'
                     WHEN size(_changed) > 0 THEN 'updated' ELSE 'unchanged' END"""
    actions_df = fk_checked_df.selectExpr(
        *map(quote, table.columns),
        f"{action} AS action",
        "if(has_parents, _changed, array()) AS changed_columns",
    )
    changes_df = warehouse.replace(f"merged_{table.name}", actions_df).filter(
        "action IN ('inserted', 'updated')"
    )
    if not changes_df.isEmpty():
        updated_df = changes_df.filter("action = 'updated'")
        delete_and_insert_rows(
            warehouse,
            table.curated_name,
            table.key,
            updated_df,
            changes_df.select(*map(quote, table.columns)),
        )


def _prefilter_stored_rows(
    stored_df: DataFrame, records: DataFrame, table: Table
) -> DataFrame:
    """Filter out most stored rows with no matching key in ``records`` to avoid shuffling them."""
    keys_df = cast_columns(records, table).selectExpr(quote(table.key))
    if fits_broadcast(stored_df) or fits_broadcast(keys_df):
        return prefilter_by_keys(stored_df, records, table.key)
    return sift(stored_df, [sieve_of_keys(keys_df, [table.key])])[0]


def delete_and_insert_rows(
    warehouse: Warehouse,
    name: str,
    key: str,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
) -> None:
    """Atomically delete rows whose keys are in ``deletes_df`` and insert ``inserts_df``, rewriting only affected parts.

    If the key set is too large to broadcast, only the stored rows that might match are shuffled.
    """
    keys_df = with_reliable_size_estimate(deletes_df.selectExpr(quote(key)))
    key_filters = [] if fits_broadcast(keys_df) else [sieve_of_keys(keys_df, [key])]

    def split_by_key_filter(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Apply the filter only if the key types match, because equal keys of different types hash differently.
        return (
            sift(df, key_filters)
            if key_filters and keys_df.dtypes[0] in df.dtypes
            else (df, df.limit(0))
        )

    labels = warehouse.parts_holding(
        name, lambda df: split_by_key_filter(df)[0].join(keys_df, key, "left_semi")
    )
    if labels:
        candidates_df, unmatched_df = split_by_key_filter(
            warehouse.read(name, labels=labels)
        )
        inserts_df = union_all(
            [unmatched_df, candidates_df.join(keys_df, key, "left_anti"), inserts_df]
        )
    warehouse.append(name, inserts_df, instead_of=labels)

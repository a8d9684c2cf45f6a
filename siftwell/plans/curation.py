"""Jobs that write curated tables and their rejected rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal
from siftwell.model import Suite, Table
from siftwell.operators.curation import (
    Curation,
    cast_valid_rows,
    filter_orphan_rows,
    split_suspect_rows,
    with_parents_found,
)
from siftwell.operators.defects import to_raw_table
from siftwell.operators.frames import union_all
from siftwell.operators.joins import fits_broadcast
from siftwell.operators.repair import repair_rows
from siftwell.operators.row_rules import invalid_rows, valid_rows, with_failed_rules
from siftwell.plans.validation import validate_raw
from siftwell.session import run_in_parallel, materialize, scratch_scope, staged
from siftwell.sources.warehouse import Warehouse


def group_by_dependency_level(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables that can be written in parallel, in topological order (parents before children)."""
    tables_by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {table.name: {fk.parent for fk in table.foreign_keys} for table in tables}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [tables_by_name[name] for name in ready if name in tables_by_name]
        sorter.done(*ready)


def read_curated_parents(
    warehouse: Warehouse, suite: Suite, table: Table
) -> dict[str, DataFrame]:
    """Read the curated tables referenced by the table's foreign keys."""
    return {
        fk.parent: warehouse.read(suite[fk.parent].curated_name)
        for fk in table.foreign_keys
    }


@scratch_scope()
def replace_curated_table(
    warehouse: Warehouse, curation: Curation, table: Table
) -> None:
    """Overwrite one curated table, enforcing its foreign keys against the stored parent tables.

    Deduplicated orphan rows go to ``waiting_<table>`` in the same pass, to support later incremental loads. For a large
    table, only keys and potential duplicates are shuffled; all other rows are written without a shuffle.
    """
    raw_df = curation.raw[table.name]
    parent_dfs = read_curated_parents(warehouse, curation.suite, table)
    if fits_broadcast(raw_df):
        suspect_df = curation.deduplicated(table.name)
        missing_keys = []
        clean_dfs = {}
    else:
        suspect_df, clean_df, missing_keys = split_suspect_rows(
            raw_df, table, parent_dfs
        )
        clean_dfs = {table.curated_name: cast_valid_rows(clean_df, table)}
    if not table.foreign_keys:
        warehouse.replace(
            table.curated_name,
            union_all([cast_valid_rows(suspect_df, table), *clean_dfs.values()]),
        )
        return
    checked_df = with_parents_found(
        suspect_df, table.foreign_keys, parent_dfs, raw_df, missing_keys
    )
    target_expr = f"if(has_parents, {literal(table.curated_name)}, {literal(table.waiting_name)}) AS target_table"
    columns_by_table = dict.fromkeys(
        [table.waiting_name, table.curated_name], table.columns
    )
    warehouse.replace_by_split(
        cast_valid_rows(checked_df, table, target_expr), columns_by_table, clean_dfs
    )


def build_curated(
    warehouse: Warehouse,
    suite: Suite,
    curation: Curation | None = None,
    only: Sequence[Table] | None = None,
) -> Curation:
    """Overwrite the curated tables, parents first. If ``curation`` is not provided, validate the raw layer first."""
    if curation is None:
        _, curation = validate_raw(warehouse, suite)
    for level in group_by_dependency_level(only or suite.tables):
        run_in_parallel(
            warehouse.spark,
            [
                partial(replace_curated_table, warehouse, curation, table)
                for table in level
            ],
        )
    return curation


def write_gated_tables(
    warehouse: Warehouse, tables: Sequence[Table], rows: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the valid rows of typed tables to ``gated_<table>``, dropping all descendants of a rejected parent row."""
    gated_dfs: dict[str, DataFrame] = {}

    def write_table(table: Table) -> None:
        source_df = rows[table.name]
        valid_df = filter_orphan_rows(
            valid_rows(source_df, table), table.foreign_keys, gated_dfs, source_df
        )
        gated_dfs[table.name] = warehouse.replace(f"gated_{table.name}", valid_df)

    for level in group_by_dependency_level(tables):
        run_in_parallel(
            warehouse.spark, [partial(write_table, table) for table in level]
        )
    return gated_dfs


def quarantine(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Split each raw table into ``valid_<table>`` and ``quarantined_<table>``, which lists each row's failed rules."""

    def split_table(table: Table) -> None:
        raw_df = warehouse.read(table.raw_name)
        checked_df = with_failed_rules(raw_df, table)
        target_expr = f"if(size(failed_rules) = 0, {literal(table.valid_name)}, {literal(table.quarantine_name)})"
        columns_by_table = {
            table.valid_name: raw_df.columns,
            table.quarantine_name: checked_df.columns,
        }
        warehouse.replace_by_split(
            checked_df.selectExpr("*", f"{target_expr} AS target_table"),
            columns_by_table,
        )

    run_in_parallel(warehouse.spark, [partial(split_table, table) for table in tables])


def replay_quarantine(
    warehouse: Warehouse, table: Table, repairs: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Repair a raw table's invalid rows, writing those that now pass to ``recovered_<table>`` and quarantining the rest.

    Returns both sets of rows, with ``repaired_columns``, ``failed_rules`` and ``recovered``. The raw table is not changed.
    """
    invalid_df = invalid_rows(warehouse.read(table.raw_name), table).drop(
        "failed_rules"
    )
    # Running the full scan and the repairs in one stage would generate a method too large for the JVM to compile.
    with staged(invalid_df) as quarantined_df:
        repaired_df = repair_rows(quarantined_df, table, repairs)
        checked_df = materialize(
            repaired_df.selectExpr("*", "size(failed_rules) = 0 AS recovered")
        )
    outputs = {
        f"recovered_{table.name}": checked_df.filter("recovered").drop(
            "repaired_columns", "failed_rules", "recovered"
        ),
        table.quarantine_name: checked_df.filter("NOT recovered").drop(
            "repaired_columns", "recovered"
        ),
    }
    warehouse.replace_all(outputs)
    return checked_df


def write_dirty_copy(
    warehouse: Warehouse, table: Table, dirty_df: DataFrame, loaded_at: datetime
) -> None:
    """Overwrite the raw table with defect-injected data and record the affected rows in ``defects_<table>``."""
    outputs = {
        table.raw_name: to_raw_table(dirty_df, table, loaded_at),
        f"defects_{table.name}": dirty_df.filter("size(defects) > 0").select(
            table.key, "defects"
        ),
    }
    warehouse.replace_all(outputs)

"""Ingest CSV files into raw tables of string columns, and export tables as CSV."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, aliased_columns, names, quote
from siftwell.model import Suite, Table
from siftwell.operators.curation import text_columns
from siftwell.operators.frames import row_counts, union_all
from siftwell.operators.joins import fits_broadcast, lookup
from siftwell.operators.ordered import with_running_sums
from siftwell.session import run_in_parallel, materialize, scratch_scope, utc_now
from siftwell.sources.csv_files import (
    AFTER_UNCLOSED_QUOTE,
    Delivery,
    csv_writer,
    read_delivery,
)
from siftwell.sources.landing import DELIVERY_STAMP, FILE_ID
from siftwell.sources.outbox import Outbox
from siftwell.sources.warehouse import Warehouse

LANDED_FILES = "landed_files"
LANDED_FILES_SCHEMA = (
    "source_file string, file_id bigint, table_name string, accepted boolean, reason string, "
    "rejected_records bigint, record_count bigint, last_seq bigint"
)
REJECTED_RECORDS = "rejected_records"


class IncompleteDeliveryError(RuntimeError):
    """Raised when a complete delivery is required but some tables have no accepted file."""

    def __init__(self, tables: list[str]):
        super().__init__(f"the delivery has no accepted file for {', '.join(tables)}")
        self.tables = tables


@scratch_scope()
def ingest(
    warehouse: Warehouse,
    suite: Suite,
    landing: str,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the raw tables with the accepted records from the CSV files under the landing directory.

    A table with no accepted file is truncated. With ``strict``, an error is raised instead and no table is modified.
    """
    delivery = read_delivery(warehouse.spark, landing, suite)
    if strict:
        require_complete(delivery, suite)
    land(warehouse, suite, delivery, loaded_at or utc_now())


def require_complete(delivery: Delivery, suite: Suite) -> None:
    """Raise ``IncompleteDeliveryError`` unless every table has an accepted file. Header-only files count."""
    delivered = {
        row[0]
        for row in delivery.files.filter("reason IS NULL")
        .select("table_name")
        .distinct()
        .collect()
    }
    if missing := [table.name for table in suite.tables if table.name not in delivered]:
        raise IncompleteDeliveryError(missing)


@scratch_scope()
def land(
    warehouse: Warehouse,
    suite: Suite,
    delivery: Delivery,
    loaded_at: datetime,
    append_as: str | None = None,
) -> None:
    """Write a delivery to the raw tables, overwriting them or, with ``append_as``, appending under that label.

    Raw rows get ``_loaded_at``, a ``_seq`` that increases in export order, and lineage columns. Every file is logged
    in ``landed_files``, and rejected records are written to ``rejected_records`` with the rejection reason.
    """
    store = (
        warehouse.replace
        if append_as is None
        else partial(warehouse.append, label=append_as)
    )
    seq_offset = 0 if append_as is None else _last_seq(warehouse)
    # All tables derive from the same records, so materialize them to parse and join to their files only once.
    shared_dfs = _assign_seq_ranges(delivery.files, seq_offset), delivery.records
    files, records = run_in_parallel(
        warehouse.spark, [partial(materialize, df) for df in shared_dfs]
    )
    file_offsets = files.selectExpr(
        "source_file", "file_id", "last_seq - record_count AS seq_before"
    )

    def store_raw_table(table: Table) -> None:
        store(table.raw_name, _build_raw_rows(records, file_offsets, table, loaded_at))

    def store_audit_tables() -> None:
        rejected = store(
            REJECTED_RECORDS, records.filter("reason IS NOT NULL").drop("fields")
        )
        notes = (
            {}
            if append_as is None
            else {"last_seq": _compute_max_seq(files) or seq_offset}
        )
        store(LANDED_FILES, _with_file_status(files, rejected), notes=notes)

    run_in_parallel(
        warehouse.spark,
        [
            store_audit_tables,
            *(partial(store_raw_table, table) for table in suite.tables),
        ],
    )


def _last_seq(warehouse: Warehouse) -> int:
    """Return the ``_seq`` high-water mark. Appends save it in the table's notes, so only the first needs a scan."""
    saved_seq = warehouse.notes(LANDED_FILES).get("last_seq")
    return (
        _compute_max_seq(warehouse.read(LANDED_FILES, LANDED_FILES_SCHEMA))
        if saved_seq is None
        else saved_seq
    )


def _compute_max_seq(files: DataFrame) -> int:
    return files.selectExpr("coalesce(max(last_seq), 0)").first()[0]


def _assign_seq_ranges(files: DataFrame, seq_offset: int) -> DataFrame:
    """Assign each file a ``_seq`` range ending at its ``last_seq``. Large file lists are range-partitioned."""
    keyed_files = files.selectExpr(
        "*", f"{DELIVERY_STAMP} AS stamp", f"{FILE_ID} AS file_id"
    )
    sort_keys = ["stamp", "file_id", "source_file"]
    if fits_broadcast(files):
        window = f"OVER (PARTITION BY table_name ORDER BY {names(sort_keys)})"
        with_totals = keyed_files.coalesce(1).selectExpr(
            "*", f"sum(record_count) {window} AS running_record_count"
        )
    else:
        with_totals = with_running_sums(
            keyed_files, ["table_name"], sort_keys, ["record_count"]
        )
    return with_totals.selectExpr(
        *files.columns, "file_id", f"{seq_offset} + running_record_count AS last_seq"
    )


def _with_file_status(files: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_counts = (
        rejected.filter(f"reason != '{AFTER_UNCLOSED_QUOTE}'")
        .groupBy("source_file")
        .count()
    )
    return files.join(rejected_counts, "source_file", "left").selectExpr(
        "source_file",
        "file_id",
        "table_name",
        "reason IS NULL AS accepted",
        "reason",
        "if(reason IS NULL, coalesce(`count`, 0), 0) AS rejected_records",
        "record_count",
        "last_seq",
    )


def _build_raw_rows(
    records: DataFrame, file_offsets: DataFrame, table: Table, loaded_at: datetime
) -> DataFrame:
    accepted = records.filter(
        f"table_name = {literal(table.name)} AND record_no > 0 AND reason IS NULL"
    )
    return lookup(accepted, file_offsets, ["source_file"]).selectExpr(
        "seq_before + record_no AS _seq",
        *[
            f"fields[{index}] AS {quote(column)}"
            for index, column in enumerate(table.columns)
        ],
        f"{literal(loaded_at)} AS _loaded_at",
        "source_file AS _source_file",
        "file_id AS _file_id",
        "record_no AS _record_no",
    )


def landing_summary(warehouse: Warehouse, suite: Suite) -> DataFrame:
    """Return each table's file count, rejected file and record counts, and raw row count."""
    aggregations = aliased_columns(
        file_count="count(source_file)",
        rejected_files="count_if(NOT accepted)",
        rejected_records="coalesce(sum(rejected_records), 0)",
        row_count="max(row_count)",
    )
    counts = row_counts(
        {
            table.name: warehouse.read(table.raw_name, table.raw_schema)
            for table in suite.tables
        }
    )
    return (
        union_all([counts, warehouse.read(LANDED_FILES, LANDED_FILES_SCHEMA)])
        .groupBy("table_name")
        .agg(*aggregations)
    )


def export_tables(
    outbox: Outbox, suite: Suite, curated: Mapping[str, DataFrame]
) -> list[str]:
    """Overwrite the CSV files in ``<outbox>/<table>`` for each curated table and return the output directories."""
    writers = {
        t.name: csv_writer(text_columns(curated[t.name], t), suite.delimiter)
        for t in suite.tables
    }
    return run_in_parallel(
        outbox.spark,
        [partial(outbox.put, name, writer) for name, writer in writers.items()],
    )

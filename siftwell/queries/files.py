"""Queries for CSV ingestion and export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.sql import literal
from siftwell.operators.diagnostics import find_missing_export_keys
from siftwell.operators.frames import union_labelled
from siftwell.plans.ingest import (
    REJECTED_RECORDS,
    export_tables,
    ingest,
    landing_summary,
)
from siftwell.plans.merge import merge_export
from siftwell.queries.inputs import (
    RAW_CLOCK,
    create_curated_warehouse,
    create_warehouse,
    read_export,
    shop_curation,
    create_landing_folder,
)
from siftwell.session import run_in_parallel, create_work_folder
from siftwell.shop import SHOP
from siftwell.sources.csv_files import header_drift, read_delivery
from siftwell.sources.landing import FILE_ID
from siftwell.sources.outbox import Outbox
from siftwell.sources.warehouse import Warehouse


def _ingest_export(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    ingest(warehouse, SHOP, create_landing_folder(spark, data_dir), RAW_CLOCK)
    return warehouse


def _accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery(spark, folder, SHOP).records.filter(
        "record_no > 0 AND reason IS NULL"
    )


def scan_csv_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted export records with their file ID and record number, regardless of file column order."""
    records = _accepted_records(spark, create_landing_folder(spark, data_dir))
    return records.selectExpr(
        f"{FILE_ID} AS file_id", "record_no", "table_name", "fields"
    )


def ingest_csv_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into the three raw tables and return file, rejection and row counts for each."""
    return landing_summary(_ingest_export(spark, data_dir), SHOP)


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files whose header has missing, extra or reordered columns."""
    return header_drift(
        read_export(spark, data_dir).select("file_id", "table_name", "csv_text"), SHOP
    )


def export_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each curated table as CSV, overwriting its folder, and return the records read back from the files."""
    output_dir = output_dir or create_work_folder(spark)
    export_tables(
        Outbox(spark, output_dir), SHOP, shop_curation(spark, data_dir).layer()
    )
    records = _accepted_records(spark, output_dir)
    return records.selectExpr("table_name", "fields[0] AS business_key", "fields")


def merge_export_into_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the curated tables and return the merge outcome for each export key."""
    target_warehouse, export_warehouse = run_in_parallel(
        spark,
        [
            lambda: create_curated_warehouse(spark, data_dir),
            lambda: _ingest_export(spark, data_dir),
        ],
    )
    return merge_export(target_warehouse, SHOP, export_warehouse.raw_layer(SHOP))


def keys_gone_from_export(
    spark: SparkSession,
    data_dir: str,
    *,
    transactions_since: datetime = datetime(2025, 4, 7),
) -> DataFrame:
    """Find curated keys expected in the export that are missing, now invalid, or only in rejected records."""
    warehouse = _ingest_export(spark, data_dir)
    expected = shop_curation(spark, data_dir).layer()
    expected["transactions"] = expected["transactions"].filter(
        f"transaction_ts >= {literal(transactions_since)}"
    )
    export = warehouse.raw_layer(SHOP)
    rejected_df = warehouse.read(REJECTED_RECORDS)
    return union_labelled(
        {
            t.name: find_missing_export_keys(
                expected[t.name], export[t.name], rejected_df, t, SHOP.delimiter
            )
            for t in SHOP.tables
        }
    )

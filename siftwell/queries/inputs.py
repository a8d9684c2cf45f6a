"""Shared inputs and default run timestamps for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell import history
from siftwell.operators.curation import Curation, cast_valid_rows
from siftwell.plans.curation import build_curated
from siftwell.session import create_work_folder
from siftwell.shop import SHOP, TRANSACTIONS
from siftwell.sources.landing import EXPORT_SCHEMA, EXPORT_TABLE, unpack_export
from siftwell.sources.tables import RawLayer, read_table
from siftwell.sources.warehouse import Warehouse

# Fixed timestamps keep query results reproducible. The jobs in ``plans`` default to the current time.
RAW_CLOCK = datetime(2025, 5, 3)
CURATED_CLOCK = datetime(2025, 5, 3, 0, 5)

HISTORY_TABLES = tuple(history.SCHEMAS)


def shop_curation(spark: SparkSession, data_dir: str) -> Curation:
    """Create a ``Curation`` for the raw layer in ``data_dir``."""
    return Curation(SHOP, RawLayer(spark, data_dir, SHOP))


def transactions_with_parent_column(
    curation: Curation, parent: str, column: str, *raw_columns: str
) -> DataFrame:
    """Return curated transactions enriched with one curated parent column, retaining any ``raw_columns``."""
    return cast_valid_rows(
        curation.kept(TRANSACTIONS.name, {parent: [column]}),
        TRANSACTIONS,
        column,
        *raw_columns
    )


def create_warehouse(
    spark: SparkSession,
    data_dir: str | None = None,
    without: tuple[str, ...] = (),
    output_dir: str | None = None,
) -> Warehouse:
    """Create an output warehouse, either empty or with a copy of the ``data_dir`` tables not in ``without``."""
    return Warehouse(
        spark, output_dir or create_work_folder(spark), source=data_dir, without=without
    )


def create_curated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse from the tables in ``data_dir`` and build its curated layer."""
    warehouse = create_warehouse(spark, data_dir)
    build_curated(warehouse, SHOP, shop_curation(spark, data_dir))
    return warehouse


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source export, with one row per CSV file."""
    return read_table(spark, data_dir, EXPORT_TABLE, EXPORT_SCHEMA)


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the export as CSV files to a new landing folder and return its path."""
    landing_dir = create_work_folder(spark)
    unpack_export(read_export(spark, data_dir), SHOP, landing_dir)
    return landing_dir

"""Queries for end-to-end curation, individual curation steps and handling of rejected rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.text import fold
from siftwell.functions.times import spans
from siftwell.operators import defects
from siftwell.operators.curation import (
    cast_columns,
    cast_valid_rows,
    curation_funnel,
    text_columns,
)
from siftwell.operators.frames import row_counts, union_labelled
from siftwell.operators.repair import with_iso_date, without_dollars
from siftwell.plans import retraction
from siftwell.plans.curation import (
    build_curated,
    quarantine,
    replay_quarantine,
    write_dirty_copy,
)
from siftwell.plans.incremental import apply_increment
from siftwell.queries.inputs import (
    HISTORY_TABLES,
    RAW_CLOCK,
    create_curated_warehouse,
    create_warehouse,
    shop_curation,
)
from siftwell.session import materialize
from siftwell.shop import CUSTOMERS, PRODUCTS, SHOP, TRANSACTIONS
from siftwell.sources.tables import RawLayer, read_raw

MONTHLY_CUTOFFS = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))
TRANSACTION_REPAIRS = {
    "unit_price": without_dollars,
    "total_amount": without_dollars,
    "transaction_ts": with_iso_date,
    "payment_method": fold,
    "status": fold,
}


def filter_valid_rows(
    spark: SparkSession, data_dir: str, *, table: str = "transactions"
) -> DataFrame:
    """Return the raw rows that pass all required-value and validity rules (curation step 1)."""
    return shop_curation(spark, data_dir).valid(table)


def dedupe_keep_first(
    spark: SparkSession, data_dir: str, *, table: str = "transactions"
) -> DataFrame:
    """Deduplicate valid raw rows by business key, keeping the earliest loaded (curation step 2)."""
    return shop_curation(spark, data_dir).deduplicated(table)


def gate_foreign_keys(
    spark: SparkSession, data_dir: str, *, table: str = "transactions"
) -> DataFrame:
    """Return the deduplicated rows whose foreign keys all match curated parent rows (curation step 3)."""
    return shop_curation(spark, data_dir).kept(table)


def cast_typed(
    spark: SparkSession, data_dir: str, *, table: str = "transactions"
) -> DataFrame:
    """Cast all raw rows to the curated types, keeping ``_seq``. Unparseable or out-of-range values become null."""
    return cast_columns(read_raw(spark, data_dir, SHOP[table]), SHOP[table], "_seq")


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row for each customer, cast to the curated types."""
    return shop_curation(spark, data_dir).curated(CUSTOMERS.name)


def curate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row for each product, typed and with dollar signs stripped from the price."""
    return shop_curation(spark, data_dir).curated(PRODUCTS.name)


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated, typed transactions that reference curated customers and products."""
    return shop_curation(spark, data_dir).curated(TRANSACTIONS.name)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each curated table."""
    return row_counts(shop_curation(spark, data_dir).layer())


def build_curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw layer, write the three curated tables, and return the row counts after each step."""
    warehouse = create_warehouse(spark, data_dir, without=HISTORY_TABLES)
    return curation_funnel(
        build_curated(warehouse, SHOP), warehouse.curated_layer(SHOP)
    )


def incremental_curation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Curate the loads incrementally and return the transactions with when each arrived and was curated."""
    warehouse = create_warehouse(spark, output_dir=output_dir)
    raw = RawLayer(spark, data_dir, SHOP)
    for increment, load_filter in enumerate(spans("_loaded_at", cutoffs), start=1):
        apply_increment(
            warehouse,
            SHOP,
            increment,
            {name: df.filter(load_filter) for name, df in raw.items()},
        )
    return warehouse.read(TRANSACTIONS.curated_name)


def retract_load(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_at: datetime = datetime(2025, 3, 14, 2),
) -> DataFrame:
    """Roll back one load in a copy of the raw and curated tables, and return the affected curated keys."""
    return retraction.retract_load(
        create_curated_warehouse(spark, data_dir), SHOP, loaded_at
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw table into valid and quarantined rows, and return the latter with their failed rules."""
    warehouse = create_warehouse(spark, data_dir)
    quarantine(warehouse, SHOP.tables)
    return union_labelled(
        {
            table.name: warehouse.read(table.quarantine_name).selectExpr(
                "_seq", f"{table.key} AS business_key", "failed_rules"
            )
            for table in SHOP.tables
        }
    )


def repair_and_replay_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply safe repairs to invalid transactions and return each row's repaired columns and remaining failures."""
    warehouse = create_warehouse(spark, data_dir, output_dir=output_dir)
    revalidated_df = replay_quarantine(warehouse, TRANSACTIONS, TRANSACTION_REPAIRS)
    timestamp_expr = f"{TRANSACTIONS['transaction_ts'].parsed} AS transaction_ts"
    return revalidated_df.selectExpr(
        "_seq", "repaired_columns", "failed_rules", "recovered", timestamp_expr
    )


def inject_defects(
    spark: SparkSession, data_dir: str, *, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Write a raw copy of the curated transactions with injected defects, and return each row with its defects."""
    curation = shop_curation(spark, data_dir)
    warehouse = create_warehouse(spark, output_dir=output_dir)
    unused_customer_id, unused_product_id = (
        defects.generate_unused_key(curation.raw[t.name], t.key)
        for t in (CUSTOMERS, PRODUCTS)
    )
    defect_specs = [
        defects.orphan_key("orphan_customer", 0.03, "customer_id", unused_customer_id),
        defects.orphan_key("orphan_product", 0.03, "product_id", unused_product_id),
        defects.null_values("null_amounts", 0.01, "quantity", "total_amount"),
        defects.duplicate_row(0.00125),
    ]
    clean_df = text_columns(curation.curated(TRANSACTIONS.name), TRANSACTIONS)
    labelled_df = materialize(
        defects.inject(clean_df, TRANSACTIONS, defect_specs, seed)
    )
    write_dirty_copy(warehouse, TRANSACTIONS, labelled_df, RAW_CLOCK)
    return cast_valid_rows(labelled_df, TRANSACTIONS, "copies", "defects")

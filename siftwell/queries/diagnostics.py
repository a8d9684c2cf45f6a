"""Queries that diagnose check failures, dropped rows and suspect curated rows."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators import accuracy, diagnostics, dispositions, triage
from siftwell.operators.curation import cast_columns
from siftwell.operators.frames import union_labelled
from siftwell.operators.volume import event_day
from siftwell.queries.inputs import shop_curation, transactions_with_parent_column
from siftwell.session import materialize
from siftwell.shop import CUSTOMERS, PRODUCTS, SHOP, TRANSACTIONS
from siftwell.sources.tables import RawLayer


def transaction_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each raw transaction was included in or excluded from the curated table."""
    df = dispositions.with_dispositions(
        shop_curation(spark, data_dir), TRANSACTIONS.name
    )
    return df.selectExpr("_seq", "transaction_id", "disposition", "first_seq")


def quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and curated transactions by country and category, including all subtotals."""
    segment_columns = {CUSTOMERS.name: ["country"], PRODUCTS.name: ["category"]}
    df = dispositions.with_dispositions(
        shop_curation(spark, data_dir), TRANSACTIONS.name, segment_columns
    )
    return dispositions.quality_by_segment(df, ["country", "category"])


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily raw transaction counts and amounts, broken down by curation disposition."""
    df = dispositions.with_dispositions(
        shop_curation(spark, data_dir), TRANSACTIONS.name
    )
    return dispositions.reconcile_by_day(
        df, event_day(df, "transaction_ts"), TRANSACTIONS["total_amount"].parsed
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all curation rules by the curated rows that would be recovered by fixing only that rule's failures."""
    return triage.rule_impact(shop_curation(spark, data_dir))


def load_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures per row-level rule and load, flagging loads with a much higher failure rate than the rest."""
    raw = RawLayer(spark, data_dir, SHOP)
    return union_labelled(
        {
            table.name: triage.failure_rates_by_load(raw[table.name], table)
            for table in SHOP.tables
        }
    )


def top_failing_values(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the most frequent failing values for each validity rule."""
    return diagnostics.top_failing_values(RawLayer(spark, data_dir, SHOP), SHOP, top)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign keys, with any parent keys that differ only in case or padding."""
    raw = RawLayer(spark, data_dir, SHOP)
    orphans = {
        fk.column: diagnostics.orphan_keys(raw, fk) for fk in TRANSACTIONS.foreign_keys
    }
    return union_labelled(orphans, "column_name")


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate key's rows are identical or conflicting, and which row is kept."""
    raw = RawLayer(spark, data_dir, SHOP)
    return union_labelled(
        {
            table.name: diagnostics.key_conflicts(raw[table.name], table)
            for table in SHOP.tables
        }
    )


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table for exact duplicates across all source columns."""
    raw = RawLayer(spark, data_dir, SHOP)
    return union_labelled(
        {
            t.name: diagnostics.duplicate_rows(raw[t.name], t.columns)
            for t in SHOP.tables
        }
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid numeric values that changed or became null when cast to the curated types."""
    curation = shop_curation(spark, data_dir)
    return union_labelled(
        {
            t.name: diagnostics.cast_losses(curation.kept(t.name), t)
            for t in (PRODUCTS, TRANSACTIONS)
        }
    )


def accuracy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated transactions with an inconsistent total, or a timestamp before signup or after load time."""
    curation = shop_curation(spark, data_dir)
    return accuracy.find_inconsistencies(
        transactions_with_parent_column(
            curation, CUSTOMERS.name, "signup_date", "_loaded_at"
        )
    )


def double_submitted_transactions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 60
) -> DataFrame:
    """Find likely double charges: the same purchase repeated under a new ID within ``gap_seconds``."""
    curation = shop_curation(spark, data_dir)
    match_columns = ["customer_id", "product_id", "quantity", "total_amount"]
    curated_df = curation.curated(TRANSACTIONS.name).selectExpr(
        "transaction_id", "transaction_ts", *match_columns
    )
    typed_raw_df = cast_columns(curation.raw[TRANSACTIONS.name], TRANSACTIONS)
    duplicates_df = accuracy.find_near_duplicates(
        curated_df,
        "transaction_id",
        "transaction_ts",
        match_columns,
        gap_seconds,
        typed_raw_df,
    )
    return duplicates_df.selectExpr(
        "transaction_id", "previous_id", "customer_id", "product_id", "gap_seconds"
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices that are IQR outliers for their product, such as those with a misplaced decimal point."""
    transactions = shop_curation(spark, data_dir).curated(TRANSACTIONS.name)
    prices = materialize(
        transactions.selectExpr("transaction_id", "product_id", "unit_price")
    )
    return accuracy.find_iqr_outliers(prices, "product_id", "unit_price").selectExpr(
        *prices.columns,
        *[
            f"CAST({bound} AS DECIMAL(12, 2)) AS {bound}"
            for bound in ("expected_low", "expected_high")
        ],
    )

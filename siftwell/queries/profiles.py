"""Exact and approximate profiling queries for the raw layer."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators import estimates, profiling
from siftwell.operators.frames import union_labelled
from siftwell.operators.key_filter import absent_keys, build_bloom_filter
from siftwell.queries.inputs import create_warehouse
from siftwell.rules import ForeignKey
from siftwell.session import run_in_parallel
from siftwell.shop import SHOP, TRANSACTIONS
from siftwell.sources.tables import RawLayer, read_raw


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values, lengths and the most common value of each raw column."""
    return profiling.column_profile(RawLayer(spark, data_dir, SHOP), SHOP)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value patterns in each raw column, such as mixed date formats or currency symbols."""
    return profiling.shape_profile(RawLayer(spark, data_dir, SHOP), SHOP)


def suggest_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = datetime(2025, 4, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Infer null tolerances and allowed values from earlier loads, test on later loads, and store them as rules."""
    warehouse = create_warehouse(spark, output_dir=output_dir)
    inferred_rules = profiling.suggest_rules(
        RawLayer(spark, data_dir, SHOP), SHOP, test_from
    )
    suggestions = warehouse.replace("rule_suggestions", inferred_rules)
    warehouse.replace("suggested_rules", profiling.to_rule_table(suggestions, SHOP))
    return suggestions


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.9
) -> DataFrame:
    """Infer candidate foreign keys from the values in the raw columns."""
    return profiling.infer_foreign_keys(
        RawLayer(spark, data_dir, SHOP), SHOP, min_share
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to identify candidate keys and near-constant columns."""
    raw = RawLayer(spark, data_dir, SHOP)
    return union_labelled(
        {
            t.name: estimates.distinct_estimates(raw[t.name], t.columns)
            for t in SHOP.tables
        }
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of quantity, unit price and total amount."""
    return estimates.daily_quantiles(
        read_raw(spark, data_dir, TRANSACTIONS),
        "transaction_ts",
        ["quantity", "unit_price", "total_amount"],
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find IDs with an unusually large share of transactions, such as placeholders and catch-all accounts."""
    columns = ["transaction_id", "customer_id", "product_id"]
    return estimates.hot_keys(
        read_raw(spark, data_dir, TRANSACTIONS), columns, min_share
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers over rolling 1-, 7- and 28-day windows from stored daily sketches."""
    sketches = estimates.daily_sketches(
        read_raw(spark, data_dir, TRANSACTIONS), "transaction_ts", "customer_id"
    )
    stored_sketches = create_warehouse(spark, output_dir=output_dir).replace(
        "daily_customer_sketches", sketches
    )
    return estimates.rolling_distinct(
        stored_sketches, {"customers_1d": 1, "customers_7d": 7, "customers_28d": 28}
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find orphan keys with a stored Bloom filter per parent. Reports only true orphans but may miss a few."""
    warehouse = create_warehouse(spark, output_dir=output_dir)
    raw = RawLayer(spark, data_dir, SHOP)

    def find_orphans(fk: ForeignKey) -> tuple[str, DataFrame]:
        bloom_filter = build_bloom_filter(raw[fk.parent], fk.parent_column)
        stored_filter = warehouse.replace(f"{fk.parent}_key_filter", bloom_filter)
        return fk.column, absent_keys(raw[fk.table], fk.column, stored_filter)

    orphans = run_in_parallel(
        spark, [partial(find_orphans, fk) for fk in TRANSACTIONS.foreign_keys]
    )
    return union_labelled(dict(orphans), "column_name")


def sampled_rule_estimates(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate row-level rule failure rates from a seeded transaction sample, as a quick check before a full run."""
    return estimates.sampled_failure_rates(
        read_raw(spark, data_dir, TRANSACTIONS), TRANSACTIONS.row_rules, share, seed
    )

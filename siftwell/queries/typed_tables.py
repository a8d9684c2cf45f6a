"""Data quality queries for already typed tables: an order schema and an event feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftwell.model import Field, Table
from siftwell.operators import diagnostics
from siftwell.operators.checks import validate
from siftwell.operators.frames import row_counts, union_labelled
from siftwell.operators.row_rules import with_validity
from siftwell.operators.timeliness import monitor_feeds
from siftwell.plans.curation import write_gated_tables
from siftwell.queries.inputs import create_warehouse
from siftwell.rules import ForeignKey, InDomain, NullShare, Positive, Required, Unique
from siftwell.session import run_in_parallel
from siftwell.sources.tables import read_table

ORDER_RULES = (
    Required(1, "orders", "o_custkey"),
    NullShare(2, "orders", "o_orderpriority", 0.02),
    InDomain(3, "orders", "o_orderstatus", ("F", "O", "P")),
    Positive(4, "orders", "o_totalprice"),
    Required(5, "lineitem", "l_shipdate"),
    Unique(6, "lineitem", ("l_orderkey", "l_linenumber")),
    InDomain(7, "lineitem", "l_returnflag", ("A", "N", "R")),
    Positive(8, "lineitem", "l_quantity"),
    Positive(9, "lineitem", "l_tax"),
)
AMOUNT_RULES = (
    Required(10, "customer", "c_acctbal"),
    Positive(11, "customer", "c_acctbal"),
    Required(12, "supplier", "s_acctbal"),
    Positive(13, "supplier", "s_acctbal"),
    Required(14, "part", "p_retailprice"),
    Positive(15, "part", "p_retailprice"),
    Required(16, "orders", "o_totalprice"),
    Positive(17, "orders", "o_totalprice"),
    Required(18, "lineitem", "l_quantity"),
    Positive(19, "lineitem", "l_quantity"),
)
ORDER_FOREIGN_KEYS = (
    ForeignKey(20, "orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey(21, "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey(22, "lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey(23, "lineitem", "l_suppkey", "supplier", "s_suppkey"),
)
NATION_FOREIGN_KEYS = (
    ForeignKey(24, "customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey(25, "supplier", "s_nationkey", "nation", "n_nationkey"),
)


def _read(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return dict(
        zip(
            names,
            run_in_parallel(
                spark, [partial(read_table, spark, data_dir, name) for name in names]
            ),
        )
    )


def validate_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check orders and line items for completeness, validity and composite key uniqueness."""
    results = validate(_read(spark, data_dir, "orders", "lineitem"), ORDER_RULES)
    return results.selectExpr(
        "rule_no", "table_name", "total_rows", "failed_rows", "passed", "severity"
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key in the order schema for orphaned child rows and unreferenced parent rows."""
    tables = _read(
        spark, data_dir, "lineitem", "orders", "customer", "part", "supplier", "nation"
    )
    return diagnostics.foreign_key_audit(
        tables, ORDER_FOREIGN_KEYS + NATION_FOREIGN_KEYS
    )


def cascade_foreign_key_gate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Drop rows with invalid amounts and their descendants, write the order tables and return per-table counts."""
    source_dfs = _read(
        spark, data_dir, "customer", "supplier", "part", "orders", "lineitem"
    )
    tables = [
        Table(
            name,
            tuple(
                Field(column, data_type)
                for column, data_type in source_dfs[name].dtypes
            ),
            tuple(
                rule for rule in AMOUNT_RULES + ORDER_FOREIGN_KEYS if rule.table == name
            ),
        )
        for name in source_dfs
    ]
    output_counts = row_counts(
        write_gated_tables(
            create_warehouse(spark, output_dir=output_dir), tables, source_dfs
        )
    )
    validation_counts = {
        table.name: with_validity(source_dfs[table.name], table).selectExpr(
            "count(*) AS total_rows", "count_if(NOT is_valid) AS invalid_rows"
        )
        for table in tables
    }
    return (
        union_labelled(validation_counts)
        .join(output_counts, "table_name")
        .selectExpr(
            "* EXCEPT (row_count)",
            "total_rows - invalid_rows - row_count AS gated_rows",
            "row_count AS kept_rows",
        )
    )


def monitor_event_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = datetime(2024, 2, 1),
    max_days: float = 2.0
) -> DataFrame:
    """Report uniqueness, freshness and hourly volume for each event type."""
    return monitor_feeds(
        read_table(spark, data_dir, "events"),
        "event_type",
        "event_id",
        "ts",
        clock,
        max_days,
    )

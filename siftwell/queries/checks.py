"""Read-only checks of the raw layer: by rule type, by table, or with user-defined rules."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators import checks
from siftwell.operators.frames import row_counts
from siftwell.operators.row_rules import valid_rows
from siftwell.queries.inputs import RAW_CLOCK
from siftwell.rules import (
    Custom,
    ForeignKey,
    Fresh,
    InDomain,
    NullShare,
    Positive,
    Required,
    Rule,
    Time,
    Unique,
)
from siftwell.shop import SHOP
from siftwell.sources.rule_table import RULE_SCHEMA, RULE_TABLE, load_rules
from siftwell.sources.tables import RawLayer, read_raw, read_table

FORMAT_RULES = (
    Custom(
        35,
        "customers",
        "email",
        "email_shape",
        lambda email: email.rlike(r"\A[^ @]++@[^ @.]*+\.[^ @]*+\z"),
    ),
    Custom(
        36,
        "customers",
        "name",
        "name_length",
        lambda name: F.length(name).between(2, 80),
    ),
    Custom(
        37,
        "transactions",
        "customer_id",
        "customer_id_shape",
        lambda key: key.rlike(r"\AC[0-9]{9}\z"),
    ),
)


def _run_checks(
    spark: SparkSession,
    data_dir: str,
    wanted: Callable[[Rule], bool],
    clock: datetime = RAW_CLOCK,
) -> DataFrame:
    return checks.validate(
        RawLayer(spark, data_dir, SHOP), list(filter(wanted, SHOP.rules)), clock
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every required column for nulls."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, Required))


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each optional column's null rate is within its threshold."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, NullShare))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for rows with duplicate business keys."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, Unique))


def check_in_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check countries, categories, payment methods and statuses against their allowed values."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, InDomain))


def check_date_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that signup dates parse as valid dates."""
    return _run_checks(
        spark,
        data_dir,
        lambda rule: isinstance(rule, Time) and rule.table == "customers",
    )


def check_timestamp_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that transaction times parse as valid timestamps."""
    return _run_checks(
        spark,
        data_dir,
        lambda rule: isinstance(rule, Time) and rule.table == "transactions",
    )


def check_positive_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that quantities, unit prices and totals are positive numbers."""
    return _run_checks(
        spark,
        data_dir,
        lambda rule: isinstance(rule, Positive) and rule.table == "transactions",
    )


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that list prices are positive numbers after stripping dollar signs."""
    return _run_checks(
        spark,
        data_dir,
        lambda rule: isinstance(rule, Positive) and rule.table == "products",
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for transactions whose customer or product is missing from the raw layer."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, ForeignKey))


def check_freshness(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Check that the latest transaction is at most two days old."""
    return _run_checks(spark, data_dir, lambda rule: isinstance(rule, Fresh), clock)


def validate_table(
    spark: SparkSession, data_dir: str, *, table: str = "transactions"
) -> DataFrame:
    """Run every rule that can be evaluated on the given table alone."""
    return checks.validate(
        {table: read_raw(spark, data_dir, SHOP[table])}, SHOP[table].own_rules
    )


def score_results(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Return the outcome, failure rate, severity and message for all 34 rules, without writing to the history."""
    return checks.validate(RawLayer(spark, data_dir, SHOP), SHOP.rules, clock)


def table_metrics(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Return each raw table's row count and check failure rate."""
    return checks.table_metrics(score_results(spark, data_dir, clock=clock))


def run_status(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Return the final status a raw validation run would have, for use as a quality gate in a scheduler."""
    return checks.run_status(score_results(spark, data_dir, clock=clock))


def check_custom_rules(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Custom] = FORMAT_RULES
) -> DataFrame:
    """Return the results of user-defined rules and the number of rows that remain valid once they are enforced."""
    suite = SHOP.with_rules(*rules)
    raw_tables = {
        name: read_raw(spark, data_dir, suite[name])
        for name in dict.fromkeys(rule.table for rule in rules)
    }
    valid_counts_df = row_counts(
        {name: valid_rows(df, suite[name]) for name, df in raw_tables.items()}
    )
    results_df = checks.validate(raw_tables, rules).join(valid_counts_df, "table_name")
    return results_df.selectExpr(*checks.RESULT_COLUMNS, "row_count AS valid_rows")


def validate_from_rule_table(
    spark: SparkSession, data_dir: str, *, clock: datetime = RAW_CLOCK
) -> DataFrame:
    """Return the outcome of every enabled rule in the rule table. Rules that cannot run are reported as ``error``."""
    rules_df = read_table(spark, data_dir, RULE_TABLE, RULE_SCHEMA)
    results_df = checks.validate(
        RawLayer(spark, data_dir, SHOP), load_rules(rules_df, SHOP), clock
    )
    outcome = "CASE passed WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'error' END AS outcome"
    rule_results_df = rules_df.filter("enabled").join(
        results_df, F.expr("rule_id = rule_no"), "left"
    )
    return rule_results_df.selectExpr("rule_id", outcome, "total_rows", "failed_rows")

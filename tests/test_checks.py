"""Tests for the validation results, row counts and messages of each rule type."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from siftwell import (
    Custom,
    Field,
    ForeignKey,
    Fresh,
    Positive,
    Required,
    Suite,
    Table,
    Unique,
    validate,
)
from siftwell.operators.checks import run_status
from siftwell.operators.row_rules import MissingColumnError, with_failed_rules
from siftwell.shop import CUSTOMERS, PRODUCTS, SHOP, TRANSACTIONS
from tests.builders import make_df, raw_layer, make_raw_table

REFERENCE_TIME = datetime(2025, 3, 2)


def results(tables, rules=SHOP.rules, reference_time=REFERENCE_TIME):
    return {
        row.rule_no: row for row in validate(tables, rules, reference_time).collect()
    }


def failed_rules(spark, table, *overrides):
    return [
        row.failed_rules
        for row in with_failed_rules(
            make_raw_table(spark, table, *overrides), table
        ).collect()
    ]


def test_clean_rows_pass_all_rules(spark):
    by_rule = results(raw_layer(spark, products=[{"price": "$35.75"}]))
    assert sorted(by_rule) == list(range(1, 35))
    assert {
        (row.passed, row.severity, row.failed_rows) for row in by_rule.values()
    } == {(True, "warning", 0)}


def test_empty_tables_fail_only_freshness(spark):
    by_rule = results(raw_layer(spark, customers=[], products=[], transactions=[]))
    assert [rule_no for rule_no, row in by_rule.items() if not row.passed] == [34]
    assert {
        (row.total_rows, row.failed_rows, row.failure_rate) for row in by_rule.values()
    } == {(0, 0, 0.0)}
    assert by_rule[34].message == "no valid transaction_ts values found"


def test_uniqueness_fails_all_duplicate_rows_and_ignores_null_keys(spark):
    keys = ["C1", "C1", "C2", None, None]
    by_rule = results(
        raw_layer(spark, customers=[{"customer_id": key} for key in keys]),
        CUSTOMERS.rules,
    )
    assert (by_rule[3].severity, by_rule[3].message) == (
        "critical",
        "2/5 rows failed field_uniqueness",
    )
    assert (by_rule[2].severity, by_rule[2].message) == (
        "high",
        "2/5 rows failed not_nullable",
    )


@pytest.mark.parametrize(
    ("nulls", "passed", "message"),
    [
        (1, True, "1/20 null (5.00%), threshold 5%"),
        (2, False, "2/20 null (10.00%), threshold 5%"),
    ],
)
def test_null_rate_passes_up_to_threshold(spark, nulls, passed, message):
    customers = [{"email": None}] * nulls + [{}] * (20 - nulls)
    result = results(raw_layer(spark, customers=customers), CUSTOMERS.row_rules)[1]
    assert (result.passed, result.failed_rows, result.threshold, result.message) == (
        passed,
        nulls,
        0.05,
        message,
    )


def test_only_required_and_validity_rules_invalidate_rows(spark):
    customers = [
        {},
        {},
        {"email": None},
        {"country": "XX"},
        {"country": None, "signup_date": "2023-02-30"},
    ]
    assert failed_rules(spark, CUSTOMERS, *customers) == [[], [], [], [8], [6, 7]]
    products = [
        {"category": None},
        {"price": "$35.75"},
        {"price": "$ 5"},
        {"price": " $5"},
        {"price": "not-a-price"},
    ]
    assert failed_rules(spark, PRODUCTS, *products) == [[], [], [], [15], [15]]
    transactions = [
        {"customer_id": "C9999", "product_id": "P999"},
        {"status": "shipped"},
        {"quantity": "-1"},
    ]
    assert failed_rules(spark, TRANSACTIONS, *transactions) == [[], [31], [23]]


def test_foreign_key_counts_orphan_rows_and_matches_duplicate_or_invalid_parents(spark):
    transactions = [{"customer_id": key} for key in ("C1", "C9999", "C9999", None)]
    by_rule = results(
        raw_layer(spark, customers=[{"country": "XX"}] * 2, transactions=transactions),
        TRANSACTIONS.foreign_keys,
    )
    assert (by_rule[32].total_rows, by_rule[32].message) == (
        4,
        "2 customer_id values missing from customers.customer_id",
    )
    assert (by_rule[32].passed, by_rule[33].passed) == (False, True)


@pytest.mark.parametrize(
    ("age", "failed_rows", "days"),
    [
        (timedelta(days=2), 0, "2.0"),
        (timedelta(days=2, seconds=1), 2, "2.0"),
        (timedelta(hours=-6), 0, "-0.3"),
    ],
)
def test_freshness_fails_all_rows_when_data_is_stale(spark, age, failed_rows, days):
    transactions = [
        {"transaction_ts": str(REFERENCE_TIME - age)},
        {"transaction_ts": "never"},
    ]
    result = results(raw_layer(spark, transactions=transactions), SHOP.rules[-1:])[34]
    assert (result.passed, result.failed_rows) == (failed_rows == 0, failed_rows)
    assert result.message == f"latest transaction {days}d old, threshold 2d"


def test_rules_support_typed_columns_special_names_and_composite_keys(spark):
    rows = [
        (1, "a", 1.5, REFERENCE_TIME),
        (1, "a", float("nan"), None),
        (1, "b", float("inf"), None),
        (None, "b", None, None),
    ]
    tables = {
        "lines": make_df(
            spark,
            "`order.no` int, `line no` string, count double, at timestamp_ntz",
            rows,
        ),
        "slots": make_df(spark, "number bigint, line string", [(1, "a")]),
    }
    composite_key = ("order.no", "line no")
    rules = [
        Unique(1, "lines", composite_key),
        ForeignKey(2, "lines", composite_key, "slots", ("number", "line")),
        Positive(3, "lines", "count"),
        Fresh(4, "lines", "at", 1),
        Required(5, "lines", "order.no"),
    ]
    assert {
        rule_no: row.failed_rows for rule_no, row in results(tables, rules).items()
    } == {1: 2, 2: 1, 3: 2, 4: 0, 5: 1}


def test_custom_rule_supports_pandas_udf(spark):
    @pandas_udf("boolean")
    def is_title(names: pd.Series) -> pd.Series:
        return names.str.istitle()

    rule = Custom(35, "customers", "name", "100% title case", is_title)
    customers = [{"name": "Dewi Lim"}, {"name": "dewi"}, {"name": None}]
    assert failed_rules(spark, CUSTOMERS.with_rules(rule), *customers) == [
        [],
        [35],
        [4],
    ]
    result = results(raw_layer(spark, customers=customers), [rule])[35]
    assert (result.dimension, result.severity, result.message) == (
        "validity",
        "medium",
        "1/3 rows failed 100% title case",
    )


def test_missing_column_raises_error(spark):
    with pytest.raises(MissingColumnError, match="country"):
        validate(
            {"customers": make_raw_table(spark, CUSTOMERS, {}).drop("country")},
            CUSTOMERS.rules,
        )


@pytest.mark.parametrize(
    ("failures", "status"),
    [
        ([], "passed"),
        (["medium", None], "warning"),
        (["medium", "high"], "failed"),
        (["critical"], "failed"),
    ],
)
def test_highest_failure_severity_determines_run_status(spark, failures, status):
    results_df = make_df(
        spark,
        "passed boolean, severity string",
        [(True, "high"), *[(False, s) for s in failures]],
    )
    assert run_status(results_df).first().status == status


def test_rejects_inconsistent_table_and_suite_definitions():
    with pytest.raises(ValueError, match="not about a column"):
        Table("t", (Field("id"),), (Required(1, "t", "other"),))
    with pytest.raises(ValueError, match="unique"):
        SHOP.with_rules(Required(1, "customers", "email"))
    with pytest.raises(ValueError, match="listed before"):
        Suite((TRANSACTIONS, CUSTOMERS, PRODUCTS), SHOP.volume)

"""Tests for diagnostic queries on small tables with hand-computed results, covering findings and near misses."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from siftwell import history
from siftwell.operators.outlier_scores import score_rows
from siftwell.queries.catalogue import QUERIES
from tests.builders import make_df, raw_layer
from tests.comparison import assert_rows_equal, collect_rows

BEFORE = "2025-04-13 23:59:59"
RECENT = "2025-04-14"


@pytest.fixture
def ask(spark, warehouse):
    """Return a function that writes a raw layer and runs a named query on it. Transactions default to unique IDs."""

    def run_query(query_name, transactions=(), **parent_tables):
        transactions_with_ids = [
            {"transaction_id": f"T{i}"} | row for i, row in enumerate(transactions)
        ]
        layer = raw_layer(spark, transactions=transactions_with_ids, **parent_tables)
        warehouse.replace_all({f"raw_{name}": df for name, df in layer.items()})
        return QUERIES[query_name](spark, warehouse.root)

    return run_query


def test_rule_impact_ranks_by_rows_recovered_from_fixing_each_rule_alone(ask):
    transactions = [
        {"transaction_id": "curated"},
        {"transaction_id": "curated", "unit_price": "0"},
        *[{"customer_id": "abroad"}] * 2,
        {"customer_id": "abroad", "product_id": "P9"},
        {"status": "lost", "quantity": "0"},
        *[{"status": "lost"}] * 2,
        {"product_id": "P9"},
    ]
    impact_df = ask(
        "rule_impact",
        transactions,
        customers=[{}, {"customer_id": "abroad", "country": "XX"}],
    )
    ranking = collect_rows(
        impact_df.select("rank", "rule_no", "gained_rows", "gained_children")
    )
    assert ranking[:4] == [(1, 8, 3, 2), (2, 31, 2, 0), (2, 32, 2, 0), (4, 33, 1, 0)]
    assert [(rank, gained_rows) for rank, _, gained_rows, _ in ranking[4:]] == [
        (5, 0)
    ] * 21


def test_load_failure_spike_must_exceed_statistical_noise(ask):
    baseline_rows = [{"status": "lost", "payment_method": "iou"}] + [{}] * 19
    spike_rows = (
        [{"status": "lost", "payment_method": "iou"}] * 9
        + [{"status": "lost"}]
        + [{}] * 10
    )
    loads_df = ask(
        "load_failure_spikes",
        baseline_rows
        + [row | {"_loaded_at": datetime(2025, 3, 9)} for row in spike_rows],
    )
    spikes_df = loads_df.filter("is_spike").selectExpr(
        "day(_loaded_at)", "rule_no", "failed_rows", "expected_rows"
    )
    assert_rows_equal(spikes_df, [(9, 31, 10, 1.0)])


def test_foreign_key_discovery_requires_90_percent_coverage(ask):
    foreign_keys_df = ask(
        "discover_foreign_keys",
        [{}] * 8 + [{"product_id": "P9"}, {"product_id": "P9", "customer_id": "C9"}],
    )
    actual_df = foreign_keys_df.filter("endswith(column_name, '_id')").select(
        "table_name", "column_name", "parent_table", "coverage"
    )
    assert_rows_equal(actual_df, [("transactions", "customer_id", "customers", 0.9)])


def test_anomaly_drivers_are_ranked_by_change_not_volume(ask):
    baseline_rows = [
        {"customer_id": "steady", "transaction_ts": f"2025-03-{day}"}
        for day in range(1, 13)
    ] * 9
    spike_rows = [{"customer_id": "new", "transaction_ts": "2025-03-12"}] * 5 + [
        baseline_rows[11]
    ]
    drivers_df = (
        ask("anomaly_drivers", baseline_rows + spike_rows)
        .filter("column_name = 'customer_id'")
        .drop("column_name")
    )
    assert_rows_equal(
        drivers_df,
        [
            (date(2025, 3, 12), 1, "new", 5, 0.0),
            (date(2025, 3, 12), 2, "steady", 10, 9.0),
        ],
    )


def test_price_drift_is_flagged_only_above_ks_critical_value(ask):
    def make_sales(product_id, high_price_count):
        prices = (
            [(BEFORE, "5")] * 8
            + [(RECENT, "5")] * (8 - high_price_count)
            + [(RECENT, "9")] * high_price_count
        )
        return [
            {"product_id": product_id, "transaction_ts": timestamp, "unit_price": price}
            for timestamp, price in prices
        ]

    products = [{}, {"product_id": "P2", "category": "sports"}]
    drift_df = ask(
        "price_drift", make_sales("P1", 7) + make_sales("P2", 6), products=products
    )
    assert_rows_equal(
        drift_df,
        [("home", 8, 8, 0.875, 0.815, True), ("sports", 8, 8, 0.75, 0.815, False)],
    )


def test_value_mix_drift_is_flagged_only_above_psi_threshold(ask):
    def make_sales(timestamp, wallet_count, pending_count):
        methods = ["e_wallet"] * wallet_count + ["cod"] * 9
        statuses = ["pending"] * pending_count + ["completed"] * 9
        return [
            {
                "transaction_ts": timestamp,
                "payment_method": methods[n],
                "status": statuses[n],
            }
            for n in range(9)
        ]

    drift_df = ask(
        "value_mix_drift", make_sales(BEFORE, 4, 4) + make_sales(RECENT, 6, 5)
    ).select("column_name", "psi", "drifted")
    payment_psi = 0.2 * math.log(65 / 45) + 0.2 * math.log(55 / 35)
    status_psi = 0.2 * math.log(55 / 45)
    assert_rows_equal(
        drift_df,
        [
            ("payment_method", payment_psi, True),
            ("status", status_psi, False),
            ("quantity", 0.0, False),
        ],
    )


def test_cast_loss_audit_reports_only_lossy_casts(ask):
    lossy_row = {"quantity": "2.5", "unit_price": "0.004", "total_amount": "1e10"}
    lossless_row = {
        "quantity": "2.0",
        "unit_price": "1.2300",
        "total_amount": "9999999999.99",
    }
    losses_df = ask("cast_loss_audit", [lossy_row, lossless_row]).select(
        "business_key", "raw_value", "curated_value", "loss"
    )
    expected = [
        ("2.5", Decimal("3.00"), "rounded"),
        ("0.004", Decimal("0.00"), "zeroed"),
        ("1e10", None, "overflow"),
    ]
    assert_rows_equal(losses_df, [("T0", *loss) for loss in expected])


def test_late_arrival_starts_on_second_day_and_ignores_duplicates(ask):
    def make_delayed_row(delay_hours, **overrides):
        return {
            "_loaded_at": datetime(2025, 3, 1, 10) + timedelta(hours=delay_hours)
        } | overrides

    rows = [
        make_delayed_row(16),
        make_delayed_row(37),
        make_delayed_row(38),
        make_delayed_row(900, transaction_id="T0"),
    ]
    assert_rows_equal(
        ask("late_arrival_profile", rows), [(date(2025, 3, 1), 3, 1, 37.0, 38.0, 38.0)]
    )


def test_incident_is_resolved_by_passing_check_but_not_skipped_check(spark, warehouse):
    run_times = {day: datetime(2025, 3, day) for day in range(1, 7)}
    runs = [
        {"run_id": str(day), "started_at": started_at, "dataset": "raw"}
        for day, started_at in run_times.items()
    ]
    passed_by_day = {1: True, 2: False, 4: False, 5: True, 6: False}
    results = [
        {"run_id": str(day), "table_name": "t", "check_name": "c", "passed": passed}
        for day, passed in passed_by_day.items()
    ]
    for name, rows in {history.RUNS: runs, history.RESULTS: results}.items():
        warehouse.replace(name, make_df(spark, history.SCHEMAS[name], rows))
    incidents_df = QUERIES["failure_incidents"](spark, warehouse.root)
    actual_df = incidents_df.select(
        "opened_at", "last_failed_at", "failing_runs", "resolved_at"
    )
    assert_rows_equal(
        actual_df,
        [
            (run_times[2], run_times[4], 2, run_times[5]),
            (run_times[6], run_times[6], 1, None),
        ],
    )


def test_rare_value_scores_as_outlier_regardless_of_cardinality(spark):
    df = make_df(spark, "code long", [(1,)] * 20 + [(1 + 4096,)])
    scores_df = (
        score_rows(df, {"code": "code"}).select("code", "outlier_score").distinct()
    )
    assert_rows_equal(scores_df, [(1, 0.0), (4097, math.log(20))])

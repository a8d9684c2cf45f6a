"""Tests that approximate results stay within their stated error bounds."""

import math
from datetime import date

import pytest

from siftwell.operators import estimates
from siftwell.operators.key_filter import absent_keys, build_bloom_filter
from siftwell.operators.profiling import to_rule_table, suggest_rules
from siftwell.queries import profiles
from siftwell.rules import InDomain, NullShare
from siftwell.shop import SHOP, TRANSACTIONS
from siftwell.sources.rule_table import RULE_SCHEMA, load_rules
from siftwell.sources.tables import read_raw
from tests.builders import make_df, raw_layer
from tests.comparison import assert_rows_equal, query_layer_rows, collect_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_data, sample_data):
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.01")


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates(spark, folder):
    exact_counts = query_layer_rows(
        folder,
        "SELECT table_name, column_name, count(value), count(DISTINCT value) FROM cells GROUP BY ALL",
    )
    for actual, exact in zip(
        sorted(collect_rows(profiles.approx_distinct_profile(spark, folder))),
        sorted(exact_counts),
        strict=True,
    ):
        assert (
            actual[:3] == exact[:3]
            and is_within_tolerance(actual[3], exact[3])
            and actual[3] <= actual[2]
        )


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = make_df(spark, "blank string, missing string", [("", None), ("", None)])
    assert_rows_equal(
        estimates.distinct_estimates(df, df.columns),
        [("blank", 2, 1), ("missing", 0, 0)],
    )
    assert_rows_equal(
        estimates.distinct_estimates(df.limit(0), ["blank"]), [("blank", 0, 0)]
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    daily_values_sql = """
        SELECT event_day, column_name, list(number) FROM readings JOIN typed_transactions USING (_seq)
        WHERE column_name IN ('quantity', 'unit_price', 'total_amount') AND number > 0 AND event_day IS NOT NULL
        GROUP BY ALL"""
    actual = sorted(collect_rows(profiles.approx_amount_quantiles(spark, folder)))
    for row, (day, column, values) in zip(
        actual, sorted(query_layer_rows(folder, daily_values_sql)), strict=True
    ):
        assert row[:3] == (day, column, len(values))
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.99), row[3:], strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * len(values) - 1
            )


def test_rolling_distinct_customers(spark, folder):
    daily_customers_sql = """
        SELECT event_day, list(customer_id) FROM typed_transactions
        WHERE event_day IS NOT NULL AND customer_id IS NOT NULL GROUP BY event_day"""
    customers_by_day = dict(query_layer_rows(folder, daily_customers_sql))
    actual = collect_rows(profiles.approx_rolling_customers(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(ids)) for day, ids in customers_by_day.items()
    )
    for window_end, _, *window_estimates in actual:
        for window_days, estimate in zip((1, 7, 28), window_estimates, strict=True):
            exact_ids = {
                key
                for day, ids in customers_by_day.items()
                if 0 <= (window_end - day).days < window_days
                for key in ids
            }
            assert is_within_tolerance(estimate, len(exact_ids))


def test_daily_sketches_support_arbitrary_date_ranges(spark):
    visits_df = make_df(
        spark,
        "day date, who string",
        [
            (date(2025, 1, day), visitor)
            for day, visitor in [(1, "a"), (2, "a"), (2, "b"), (9, "c")]
        ],
    )
    sketches_df = estimates.daily_sketches(visits_df, "day", "who")
    assert collect_rows(
        estimates.estimate_distinct_between(
            sketches_df, date(2025, 1, 1), date(2025, 1, 8)
        )
    ) == [(2,)]


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, folder):
    exact = set(
        query_layer_rows(
            folder,
            "SELECT column_name, value, count(*) FROM failures WHERE kind = 'parent' GROUP BY ALL",
        )
    )
    actual = set(collect_rows(profiles.approx_orphan_screen(spark, folder)))
    assert actual <= exact and len(exact - actual) <= 2


def test_bloom_filter_detects_nearly_all_missing_keys_without_broadcast(
    spark, no_broadcast
):
    keys_df = spark.range(40_000).selectExpr("id", "'key ' || id AS key")
    bloom_filter = build_bloom_filter(keys_df.filter("id < 20000"), "key")
    missing_ids = {
        int(key.split()[1])
        for key, _ in collect_rows(absent_keys(keys_df, "key", bloom_filter))
    }
    assert min(missing_ids) >= 20_000 and len(missing_ids) >= 19_980


def test_sampled_failure_rates_are_within_tolerance(spark, folder):
    exact_rates = dict(
        query_layer_rows(
            folder, "SELECT rule_no, failed_rows / total_rows FROM raw_results"
        )
    )
    actual = collect_rows(profiles.sampled_rule_estimates(spark, folder))
    assert [row[0] for row in actual] == [
        number for number in range(16, 32) if number != 20
    ]
    for rule_no, total_rows, sample_size, failures, rate in actual:
        exact = exact_rates[rule_no]
        assert (
            abs(sample_size - total_rows / 10) <= 3 + 1.5 * math.sqrt(total_rows)
            and rate == failures / sample_size
        )
        assert abs(rate - exact) <= 3 / sample_size + 5 * math.sqrt(
            exact * (1 - exact) / sample_size
        )


def test_sampling_is_independent_of_row_order_and_partitioning(spark, awkward_data):
    raw_df = read_raw(spark, awkward_data, TRANSACTIONS)
    input_dfs = (
        raw_df,
        raw_df.repartition(3, "quantity").sortWithinPartitions("status"),
    )
    assert_rows_equal(
        *[
            estimates.sampled_failure_rates(df, TRANSACTIONS.row_rules, 0.1, 42)
            for df in input_dfs
        ]
    )


def test_suggested_rules_can_be_loaded_from_rule_table(spark):
    raw = raw_layer(
        spark, customers=[{}, {}, {"email": None}], products=[], transactions=[]
    )
    rules_df = to_rule_table(suggest_rules(raw, SHOP, test_from=date(2026, 1, 1)), SHOP)
    assert rules_df.dtypes == make_df(spark, RULE_SCHEMA, []).dtypes
    rules = load_rules(rules_df, SHOP)
    assert len({rule.number for rule in rules}) == 18 + 5
    assert {rule for rule in rules if rule.column == "email"} == {
        NullShare(5, "customers", "email", 0.34),
        InDomain(6, "customers", "email", ("dewi@shop.example",)),
    }

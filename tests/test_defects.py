"""Tests for defect injection and synthetic data generation."""

import math
from collections import Counter
from datetime import date, datetime

from siftwell import validate
from siftwell.operators import defects
from siftwell.operators.curation import text_columns
from siftwell.operators.synthetic import (
    ShopSize,
    generate_clean_shop,
    generate_dirty_shop,
)
from siftwell.operators.volume import daily_counts, with_z_scores
from siftwell.queries.curation import inject_defects
from siftwell.shop import SHOP, TRANSACTIONS
from tests.builders import LOADED_AT, make_df, make_raw_table
from tests.comparison import assert_rows_equal, query_layer_rows, collect_rows

TODAY = date(2025, 6, 30)
REFERENCE_TIME = datetime(2025, 7, 1)
SIZE = ShopSize(transactions=3000)


def test_injection_matches_defect_rates_and_preserves_other_values(
    spark, sample_data, warehouse
):
    data_dir = str(sample_data / "sf0.01")
    clean_rows = {
        row[0]: row for row in query_layer_rows(data_dir, "FROM curated_transactions")
    }
    parent_keys = {
        key for (key,) in query_layer_rows(data_dir, "SELECT value FROM parent_keys")
    }
    dirty_rows = collect_rows(
        inject_defects(spark, data_dir, output_dir=warehouse.root)
    )
    assert sorted(row[0] for row in dirty_rows) == sorted(clean_rows)
    for *values, copies, labels in dirty_rows:
        expected = list(clean_rows[values[0]])
        for column_index, label in ((1, "orphan_customer"), (2, "orphan_product")):
            if label in labels:
                assert values[column_index] not in parent_keys
                expected[column_index] = values[column_index]
        if "null_amounts" in labels:
            expected[3] = expected[5] = None
        assert (values, copies, labels) == (
            expected,
            1 + ("duplicate" in labels),
            sorted(labels),
        )
    assert warehouse.read("raw_transactions").count() == sum(
        row[-2] for row in dirty_rows
    )
    assert_rows_equal(
        warehouse.read("defects_transactions"),
        [(row[0], row[-1]) for row in dirty_rows if row[-1]],
    )
    defect_counts = Counter(label for row in dirty_rows for label in row[-1])
    for label, rate in {
        "orphan_customer": 0.03,
        "orphan_product": 0.03,
        "null_amounts": 0.01,
        "duplicate": 0.00125,
    }.items():
        assert abs(defect_counts[label] - rate * len(clean_rows)) <= 3 + 5 * math.sqrt(
            rate * len(clean_rows)
        )


def test_same_seed_selects_same_rows_regardless_of_partitioning(spark):
    transactions_df = text_columns(
        generate_clean_shop(spark, SIZE, TODAY, 1)["transactions"], TRANSACTIONS
    )

    def get_duplicated_keys(df, seed):
        injected_df = defects.inject(
            df, TRANSACTIONS, [defects.duplicate_row(0.1)], seed
        )
        return {
            key
            for key, copies in collect_rows(
                injected_df.select("transaction_id", "copies")
            )
            if copies == 2
        }

    assert (
        get_duplicated_keys(transactions_df, 7)
        == get_duplicated_keys(transactions_df.repartition(3), 7)
        != get_duplicated_keys(transactions_df, 8)
    )


def test_defects_apply_in_order_and_duplicates_get_unique_seq(spark):
    defect_specs = [
        defects.dollar_prefix(1, "unit_price"),
        defects.one_day_spike(1, "transaction_ts", date(2025, 3, 14)),
        defects.shift_timestamps_back("transaction_ts", days=5),
        defects.duplicate_row(1),
    ]
    injected_df = defects.inject(
        make_raw_table(spark, TRANSACTIONS, {}), TRANSACTIONS, defect_specs, seed=1
    )
    raw_df = defects.to_raw_table(injected_df, TRANSACTIONS, LOADED_AT)
    assert raw_df.dtypes == make_df(spark, TRANSACTIONS.raw_schema, []).dtypes
    assert_rows_equal(
        raw_df.select("_seq", "unit_price", "transaction_ts"),
        [(n, "$10.00", "2025-03-09 10:00:00") for n in (0, 1)],
    )


def test_clean_synthetic_data_passes_all_rules(spark):
    string_tables = {
        name: text_columns(df, SHOP[name])
        for name, df in generate_clean_shop(spark, SIZE, TODAY, 42).items()
    }
    assert (
        collect_rows(
            validate(string_tables, SHOP.rules, REFERENCE_TIME).filter(
                "failed_rows > 0 OR NOT passed"
            )
        )
        == []
    )


def test_rule_failures_match_defects_in_dirty_synthetic_data(spark):
    dirty_tables = {
        name: defects.explode_copies(df)
        for name, df in generate_dirty_shop(spark, SIZE, TODAY, 42).items()
    }
    defect_counts = Counter(
        (name, label)
        for name, df in dirty_tables.items()
        for row in collect_rows(df.select("defects"))
        for label in row[0]
    )
    failure_counts = dict(
        collect_rows(
            validate(dirty_tables, SHOP.rules, REFERENCE_TIME)
            .filter("failed_rows > 0")
            .select("rule_no", "failed_rows")
        )
    )
    assert failure_counts == {
        1: defect_counts["customers", "null_email"],
        3: defect_counts["customers", "duplicate"],
        9: defect_counts["products", "null_category"],
        11: defect_counts["products", "duplicate"],
        16: defect_counts["transactions", "null_amounts"],
        17: defect_counts["transactions", "null_amounts"],
        18: defect_counts["transactions", "null_payment_method"],
        20: defect_counts["transactions", "duplicate"],
        32: defect_counts["transactions", "orphan_customer"],
        33: defect_counts["transactions", "orphan_product"],
        34: defect_counts["transactions", "shifted_back"],
    }
    spikes_df = with_z_scores(
        daily_counts(dirty_tables["transactions"], "transaction_ts")
    ).filter("is_anomaly")
    assert collect_rows(spikes_df.select("event_day")) == [(date(2025, 5, 26),)]

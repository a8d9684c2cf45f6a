"""Tests for curated table contents after full builds, incremental loads, merges and repairs."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest

from siftwell import Curation, Warehouse
from siftwell.operators.diagnostics import find_missing_export_keys
from siftwell.operators.frames import union_all
from siftwell.operators.repair import repair_rows
from siftwell.plans.curation import build_curated, quarantine, replay_quarantine
from siftwell.plans.incremental import (
    apply_increment,
    prune_waiting_tables,
    get_waiting_rows,
)
from siftwell.plans.ingest import REJECTED_RECORDS, ingest
from siftwell.plans.merge import merge_export
from siftwell.plans.retraction import retract_load
from siftwell.queries.curation import TRANSACTION_REPAIRS, repair_and_replay_quarantine
from siftwell.queries.files import keys_gone_from_export, merge_export_into_curated
from siftwell.shop import SHOP, TRANSACTIONS
from siftwell.sources.tables import RawLayer
from tests.builders import LOADED_AT, make_df, raw_layer, make_raw_table
from tests.comparison import assert_rows_equal, query_layer_rows, collect_rows

LATER_LOADED_AT = datetime(2025, 3, 3, 2)


def test_deduplication_keeps_first_valid_row_in_load_order(spark):
    duplicates = [
        {"name": "Later Load", "_loaded_at": LATER_LOADED_AT},
        {"name": None},
        {"name": "Kept"},
        {"name": "Later Row"},
    ]
    curation = Curation(
        SHOP, raw_layer(spark, customers=duplicates, products=[{"price": "$10.005"}])
    )
    assert collect_rows(curation.curated("customers").select("name")) == [("Kept",)]
    assert collect_rows(curation.curated("products").select("price")) == [
        (Decimal("10.01"),)
    ]


def test_key_is_excluded_when_first_row_has_no_curated_parent(spark):
    raw = raw_layer(
        spark,
        customers=[{}, {}, {"customer_id": "dropped", "country": "XX"}],
        transactions=[
            {"transaction_id": "kept"},
            {"transaction_id": "orphan first", "customer_id": "C9999"},
            {"transaction_id": "orphan first"},
            {"transaction_id": "child of dropped", "customer_id": "dropped"},
        ],
    )
    assert collect_rows(
        Curation(SHOP, raw).curated("transactions").select("transaction_id")
    ) == [("kept",)]


def test_valid_and_quarantine_tables_preserve_all_raw_rows(
    spark, awkward_data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), awkward_data)
    quarantine(warehouse, SHOP.tables)
    for table in SHOP.tables:
        combined_df = warehouse.read(table.valid_name).union(
            warehouse.read(table.quarantine_name).drop("failed_rules")
        )
        assert_rows_equal(combined_df, warehouse.read(table.raw_name))


def test_rebuild_is_independent_of_partitioning(spark, awkward_data, warehouse):
    raw = RawLayer(spark, awkward_data, SHOP)
    for layer in (raw, {name: df.repartition(5) for name, df in raw.items()}):
        build_curated(warehouse, SHOP, Curation(SHOP, layer))
    for table in SHOP.tables:
        assert_rows_equal(
            warehouse.read(table.curated_name),
            query_layer_rows(awkward_data, f"FROM {table.curated_name}"),
        )


def test_increment_can_be_retried_after_interruption(spark, warehouse, monkeypatch):
    first_batch = raw_layer(
        spark, transactions=[{}, {"transaction_id": "waits", "customer_id": "C2"}]
    )
    second_batch = raw_layer(
        spark,
        customers=[{"customer_id": "C2"}],
        transactions=[
            {"transaction_id": "waits", "quantity": "9"},
            {"transaction_id": "never", "product_id": "P9"},
        ],
    )
    assert apply_increment(warehouse, SHOP, 1, first_batch)

    original_commit = warehouse.commit

    def fail_on_waiting_table_commit(name, *args):
        if name == TRANSACTIONS.waiting_name:
            raise InterruptedError
        original_commit(name, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse, "commit", fail_on_waiting_table_commit)
        apply_increment(warehouse, SHOP, 2, second_batch)
    assert apply_increment(warehouse, SHOP, 2, second_batch)
    assert not apply_increment(warehouse, SHOP, 2, second_batch)

    curated_df = warehouse.read("curated_transactions").select(
        "transaction_id", "quantity", "arrived_in", "admitted_in"
    )
    assert_rows_equal(curated_df, [("T1", 1, 1, 1), ("waits", 1, 1, 2)])
    assert_rows_equal(
        warehouse.read("curated_customers").select("customer_id"), [("C1",), ("C2",)]
    )
    assert_rows_equal(
        get_waiting_rows(warehouse, TRANSACTIONS).select("transaction_id"), [("never",)]
    )


def test_full_build_plus_increments_matches_full_rebuild(spark, warehouse):
    orphans = [
        {"transaction_id": "waits", "customer_id": "late"},
        {"transaction_id": "orphan", "product_id": "P9"},
    ]
    later_load = {"_loaded_at": LATER_LOADED_AT}
    loads = [
        raw_layer(spark, transactions=[{}, *orphans]),
        raw_layer(
            spark,
            transactions=[
                later_load | {"transaction_id": key} for key in ("orphan", "T2")
            ],
        ),
        raw_layer(
            spark, customers=[later_load | {"customer_id": "late"}], transactions=[]
        ),
    ]
    build_curated(warehouse, SHOP, Curation(SHOP, loads[0]))
    waiting_files = warehouse.read(TRANSACTIONS.waiting_name).inputFiles()
    for batch_id in (1, 2):
        apply_increment(warehouse, SHOP, batch_id, loads[batch_id])

    full_build = Curation(
        SHOP, {name: union_all(load[name] for load in loads) for name in loads[0]}
    )
    for table in SHOP.tables:
        assert_rows_equal(
            warehouse.read(table.curated_name), full_build.curated(table.name)
        )
    assert_rows_equal(
        warehouse.read("curated_transactions").select("transaction_id"),
        [("T1",), ("T2",), ("waits",)],
    )
    waiting_df = warehouse.read(TRANSACTIONS.waiting_name)
    assert waiting_df.count() == 2 and set(waiting_files) < set(waiting_df.inputFiles())
    prune_waiting_tables(warehouse, SHOP)
    assert_rows_equal(
        warehouse.read(TRANSACTIONS.waiting_name).select("transaction_id"),
        [("orphan",)],
    )


def test_retracting_load_matches_full_build_without_it(spark, warehouse):
    later_load = {"_loaded_at": LATER_LOADED_AT}
    raw = raw_layer(
        spark,
        customers=[{}, later_load | {"name": "Next Copy"}, {"customer_id": "gone"}],
        products=[later_load],
        transactions=[
            later_load,
            later_load | {"transaction_id": "goes along", "customer_id": "gone"},
            {"transaction_id": "enters", "product_id": "P9"},
            later_load | {"transaction_id": "enters"},
        ],
    )
    warehouse.replace_all({SHOP[name].raw_name: df for name, df in raw.items()})
    build_curated(warehouse, SHOP, Curation(SHOP, raw))
    assert_rows_equal(
        retract_load(warehouse, SHOP, LOADED_AT).drop("table_name"),
        [
            ("C1", "replaced", 1, 2),
            ("gone", "deleted", 3, None),
            ("goes along", "deleted", 2, None),
            ("enters", "inserted", None, 4),
        ],
    )
    remaining_raw = {name: df.filter("day(_loaded_at) = 3") for name, df in raw.items()}
    for table in SHOP.tables:
        assert_rows_equal(warehouse.read(table.raw_name), remaining_raw[table.name])
        assert_rows_equal(
            warehouse.read(table.curated_name),
            Curation(SHOP, remaining_raw).curated(table.name),
        )
    assert_rows_equal(
        get_waiting_rows(warehouse, TRANSACTIONS).select("transaction_id"),
        [("goes along",)],
    )

    parts_before = list(map(warehouse.parts, warehouse.names()))
    assert retract_load(warehouse, SHOP, LOADED_AT).isEmpty()
    assert list(map(warehouse.parts, warehouse.names())) == parts_before


def test_merge_rewrites_only_parts_with_updated_keys(spark, warehouse):
    build_curated(warehouse, SHOP, Curation(SHOP, raw_layer(spark)))
    part_snapshots = [set(warehouse.parts("curated_customers").values())]
    for name in ("Inserted", "Updated", "Updated"):
        merge_export(
            warehouse,
            SHOP,
            raw_layer(spark, customers=[{"customer_id": "C2", "name": name}]),
        )
        part_snapshots.append(set(warehouse.parts("curated_customers").values()))
    after_build, after_insert, after_update, after_rerun = part_snapshots
    assert (
        after_build == after_insert & after_update
        and len(after_update) == 2
        and after_rerun == after_update
    )
    assert_rows_equal(
        warehouse.read("curated_customers").select("name"),
        [("Dewi Lim",), ("Updated",)],
    )


def test_merge_upserts_full_rows_preserves_others_and_is_idempotent(spark, warehouse):
    build_curated(
        warehouse,
        SHOP,
        Curation(
            SHOP, raw_layer(spark, transactions=[{}, {"transaction_id": "stays"}])
        ),
    )
    export = raw_layer(
        spark,
        customers=[
            {"email": None},
            {"customer_id": "C2"},
            {"customer_id": "C3", "country": "XX"},
        ],
        products=[{"price": "$10"}],
        transactions=[
            {"customer_id": "C3"},
            {"transaction_id": "T2", "customer_id": "C2"},
        ],
    )
    actions_df = merge_export(warehouse, SHOP, export).drop("table_name")
    rerun_actions_df = (
        merge_export(warehouse, SHOP, export)
        .filter("action != 'unchanged'")
        .drop("table_name")
    )

    changes = [
        ("C1", "updated", ["email"]),
        ("C2", "inserted", []),
        ("T2", "inserted", []),
    ]
    assert_rows_equal(
        actions_df, [*changes, ("P1", "unchanged", []), ("T1", "rejected", [])]
    )
    assert_rows_equal(rerun_actions_df, [("T1", "rejected", [])])
    transactions_df = warehouse.read("curated_transactions").select(
        "transaction_id", "customer_id"
    )
    assert_rows_equal(transactions_df, [("T1", "C1"), ("stays", "C1"), ("T2", "C2")])
    assert_rows_equal(
        warehouse.read("curated_customers").select("email"),
        [(None,), ("dewi@shop.example",)],
    )
    assert_rows_equal(
        warehouse.read("unmerged_customers").select("customer_id"), [("C3",)]
    )


def test_merge_export_matches_row_by_row_upsert(spark, awkward_data, landed_export):
    deduplicated_transactions = "typed_transactions SEMI JOIN (FROM first_rows WHERE table_name = 'transactions') USING (_seq)"
    merged, expected = {}, []
    for table in SHOP.tables:
        target = merged[table.name] = {
            row[0]: row
            for row in query_layer_rows(awkward_data, f"FROM {table.curated_name}")
        }
        source = (
            deduplicated_transactions if table is TRANSACTIONS else table.curated_name
        )
        for row in query_layer_rows(
            landed_export, f"SELECT {', '.join(table.columns)} FROM {source}"
        ):
            if table is TRANSACTIONS and not (
                row[1] in merged["customers"] and row[2] in merged["products"]
            ):
                expected.append((table.name, row[0], "rejected", []))
                continue
            changed_columns = [
                column
                for column, old, new in zip(table.columns, target.get(row[0], row), row)
                if old != new
            ]
            action = (
                "inserted"
                if row[0] not in target
                else "updated" if changed_columns else "unchanged"
            )
            expected.append((table.name, row[0], action, changed_columns))
            target[row[0]] = row
    assert_rows_equal(merge_export_into_curated(spark, awkward_data), expected)


def test_reports_curated_keys_without_valid_export_row(
    spark, awkward_data, landed_export
):
    expected_keys_sql = """
        SELECT 'customers', customer_id FROM curated_customers
        UNION ALL SELECT 'products', product_id FROM curated_products
        UNION ALL SELECT 'transactions', transaction_id FROM kept_transactions WHERE event_day >= '2025-04-07'"""
    exported_keys = set(
        query_layer_rows(landed_export, "SELECT table_name, business_key FROM raw_rows")
    )
    valid_keys = set(
        query_layer_rows(
            landed_export, "SELECT table_name, business_key FROM valid_rows"
        )
    )
    missing_keys = set(query_layer_rows(awkward_data, expected_keys_sql)) - valid_keys
    assert missing_keys & exported_keys and missing_keys - exported_keys
    files = query_layer_rows(
        awkward_data, "SELECT table_name, csv_text FROM source_files"
    )
    source_fields = {
        (name, field)
        for name, text in files
        for row in csv.reader(io.StringIO(text, ""))
        for field in row
    }
    findings = dict.fromkeys(source_fields, "rejected") | dict.fromkeys(
        exported_keys, "now_invalid"
    )
    expected = [(*key, findings.get(key, "absent")) for key in missing_keys]
    assert_rows_equal(keys_gone_from_export(spark, awkward_data), expected)


def test_key_in_rejected_file_or_record_is_not_reported_absent(
    spark, warehouse, tmp_path
):
    records = 'fine,a,home,1\nspoilt,a,home,0\nshort,a\nx,long,a,home,1\nopen,"a,home,1\nswallowed,a,home,1'
    (tmp_path / "products_a.csv").write_text(
        f"product_id,product_name,category,price\n{records}"
    )
    (tmp_path / "products_b.csv").write_text("sku,price\nrenamed,1\nfine,1")
    (tmp_path / "customers.csv").write_text("customer_id\ngone")
    ingest(warehouse, SHOP, str(tmp_path))
    findings = dict.fromkeys(
        ["short", "long", "open", "swallowed", "renamed"], "rejected"
    )
    findings |= {"spoilt": "now_invalid", "gone": "absent"}
    curated_df = make_df(
        spark, "product_id string", [(key,) for key in [*findings, "fine"]]
    )
    ingested_dfs = warehouse.read("raw_products"), warehouse.read(REJECTED_RECORDS)
    assert_rows_equal(
        find_missing_export_keys(curated_df, *ingested_dfs, SHOP["products"], ","),
        findings.items(),
    )


def test_repair_is_applied_only_when_it_fixes_invalid_value(spark):
    raw_df = make_raw_table(
        spark,
        TRANSACTIONS,
        {
            "status": " Completed ",
            "unit_price": "$5$",
            "transaction_ts": "03/01/2025 10:00",
        },
        {"status": "SHIPPED", "unit_price": "$0", "transaction_ts": "20250301"},
        {"status": None, "transaction_ts": "2025/02/30"},
    )
    repaired_df = repair_rows(raw_df, TRANSACTIONS, TRANSACTION_REPAIRS)
    assert collect_rows(
        repaired_df.select(
            "status", "unit_price", "transaction_ts", "repaired_columns", "failed_rules"
        )
    ) == [
        (
            "completed",
            "5",
            "2025-03-01 10:00",
            ["unit_price", "transaction_ts", "status"],
            [],
        ),
        ("SHIPPED", "$0", "2025-03-01", ["transaction_ts"], [25, 31]),
        (None, "10.00", "2025/02/30", [], [28, 30]),
    ]


def test_recovered_rows_are_stored_with_raw_schema(spark, warehouse):
    raw_df = warehouse.replace(
        "raw_transactions",
        make_raw_table(
            spark, TRANSACTIONS, {"status": "COMPLETED"}, {"status": "x"}, {}
        ),
    )
    replay_quarantine(warehouse, TRANSACTIONS, TRANSACTION_REPAIRS)
    assert_rows_equal(
        warehouse.read("recovered_transactions"),
        make_raw_table(spark, TRANSACTIONS, {}),
    )
    assert_rows_equal(
        warehouse.read("quarantined_transactions").select("_seq", "failed_rules"),
        [(2, [31])],
    )
    assert_rows_equal(warehouse.read("raw_transactions"), raw_df)


def test_replay_clears_failed_rules_only_for_repaired_columns(spark, awkward_data):
    original_failures = dict(
        query_layer_rows(
            awkward_data,
            "SELECT _seq, failed_rules FROM invalid_rows WHERE table_name = 'transactions'",
        )
    )
    column_by_rule = {rule.number: rule.column for rule in TRANSACTIONS.rules}
    replayed = collect_rows(repair_and_replay_quarantine(spark, awkward_data))
    assert sorted(row[0] for row in replayed) == sorted(original_failures)
    for seq, repaired_columns, failed_rules, recovered, timestamp in replayed:
        assert failed_rules == [
            rule_no
            for rule_no in original_failures[seq]
            if column_by_rule[rule_no] not in repaired_columns
        ]
        assert recovered == (not failed_rules)
        assert (timestamp is None) == bool({27, 28} & set(failed_rules))
    assert {column for row in replayed for column in row[1]} == set(TRANSACTION_REPAIRS)

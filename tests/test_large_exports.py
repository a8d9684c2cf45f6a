"""Tests for ingesting and merging exports too large to broadcast, using synthetic files."""

import pytest
from pyspark.sql import functions as F

from siftwell import Curation
from siftwell.plans.ingest import land
from siftwell.plans.merge import delete_and_insert_rows, merge_export
from siftwell.shop import SHOP
from siftwell.sources.csv_files import Delivery, read_delivery
from tests.builders import LOADED_AT, make_df, raw_layer
from tests.comparison import assert_rows_equal

HEADER = "product_id,product_name,category,price\n"


def test_small_files_are_coalesced_into_fewer_tasks(spark, tmp_path, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    file_count = 16 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        (tmp_path / f"products_{i}.csv").write_text(f"{HEADER}P{i},Kettle,home,1\n")
    records_df = read_delivery(spark, str(tmp_path), SHOP).records
    assert len(records_df.inputFiles()) < file_count / 2
    assert_rows_equal(
        records_df.filter("record_no = 1").selectExpr("fields[0]"),
        [(f"P{i}",) for i in range(file_count)],
    )


def test_landing_parses_each_record_once(spark, warehouse, tmp_path, no_broadcast):
    (tmp_path / "products.csv").write_text(
        f'\n{HEADER}P1,"Two\nlines",home,1\nshort\nP2,Kettle,home,1\n'
    )
    delivery = read_delivery(spark, str(tmp_path), SHOP)
    record_counter = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda name: record_counter.add(1) or name, "string"
    ).asNondeterministic()
    records_df = delivery.records.withColumn("table_name", counting_udf("table_name"))
    land(warehouse, SHOP, Delivery(delivery.files, records_df), LOADED_AT)
    assert record_counter.value == 4
    assert_rows_equal(
        warehouse.read("raw_products").select("_seq", "product_name"),
        [(1, "Two\nlines"), (3, "Kettle")],
    )


def test_merge_handles_all_action_types_without_broadcast(
    spark, warehouse, no_broadcast
):
    curated_tables = Curation(
        SHOP,
        raw_layer(spark, transactions=[{"transaction_id": f"T{n}"} for n in range(4)]),
    ).layer()
    warehouse.replace_all(
        {SHOP[name].curated_name: df for name, df in curated_tables.items()}
    )
    updates = [
        {"transaction_id": "T1"},
        {"transaction_id": "T2", "quantity": "2"},
        {"transaction_id": "T3", "quantity": "3", "customer_id": "unknown"},
        {"transaction_id": "T4", "quantity": "4"},
    ]
    actions_df = merge_export(warehouse, SHOP, raw_layer(spark, transactions=updates))
    assert_rows_equal(
        actions_df.filter("table_name = 'transactions'").drop("table_name"),
        [
            ("T1", "unchanged", []),
            ("T2", "updated", ["quantity"]),
            ("T3", "rejected", []),
            ("T4", "inserted", []),
        ],
    )
    merged_df = warehouse.read("curated_transactions").select(
        "transaction_id", "quantity"
    )
    assert_rows_equal(
        merged_df, [("T0", 1), ("T1", 1), ("T2", 2), ("T3", 1), ("T4", 4)]
    )


@pytest.mark.parametrize("key_type", ["bigint", "int", "string"])
def test_rows_are_deleted_regardless_of_key_type(
    spark, warehouse, no_broadcast, key_type
):
    warehouse.replace(
        "numbers", make_df(spark, "id bigint", [(1,), (2,), (2,), (None,)])
    )
    delete_keys_df = make_df(spark, "id bigint", [(2,), (None,)]).selectExpr(
        f"CAST(id AS {key_type}) AS id"
    )
    delete_and_insert_rows(
        warehouse, "numbers", "id", delete_keys_df, spark.range(7, 8)
    )
    assert_rows_equal(warehouse.read("numbers"), [(1,), (7,), (None,)])

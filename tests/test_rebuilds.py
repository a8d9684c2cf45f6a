"""Tests for the shuffle cost and storage footprint of repeated full builds of large tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftwell import Curation, Warehouse
from siftwell.operators import curation
from siftwell.operators.joins import fits_broadcast, lookup
from siftwell.operators.ordered import first_per_key
from siftwell.plans.curation import build_curated
from siftwell.session import clone_session, get_shared_folder
from siftwell.shop import SHOP
from tests.builders import raw_layer
from tests.comparison import assert_rows_equal


def test_rebuilds_do_not_shuffle_clean_rows_or_leave_stale_data(
    spark, warehouse, no_broadcast, gated_counts
):
    scratch_dir = Path(get_shared_folder(spark))
    initial_paths = set(scratch_dir.iterdir())
    for ids in (range(50), [0, *range(80)]):
        raw = raw_layer(spark, transactions=[{"transaction_id": f"T{i}"} for i in ids])
        build_curated(warehouse, SHOP, Curation(SHOP, raw))
    warehouse.free_replaced()

    assert gated_counts == [0, 1]
    read_options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    stored_df = spark.read.parquet(
        f"{warehouse.root}/curated_transactions", **read_options
    )
    assert_rows_equal(
        stored_df.select("transaction_id"), [(f"T{i}",) for i in range(80)]
    )
    assert set(scratch_dir.iterdir()) == initial_paths


def test_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, warehouse, no_broadcast, monkeypatch
):
    shuffled_counts = {}

    def spy_first_per_key(df, keys, order):
        shuffled_counts[keys[0]] = df.count()
        return first_per_key(df, keys, order)

    monkeypatch.setattr(curation, "first_per_key", spy_first_per_key)
    customers = [
        {"country": "XX"},
        {"country": "VN"},
        *({"customer_id": f"C{i}"} for i in range(30)),
    ]
    orphans = [{"transaction_id": f"O{i}", "customer_id": "unknown"} for i in range(30)]
    raw = raw_layer(spark, customers=customers, transactions=[{}, {}, *orphans])
    build_curated(warehouse, SHOP, Curation(SHOP, raw))

    assert shuffled_counts == {"customer_id": 2, "product_id": 0, "transaction_id": 2}
    countries_df = warehouse.read("curated_customers").select("customer_id", "country")
    assert_rows_equal(
        countries_df, [(f"C{i}", "VN" if i == 1 else "SG") for i in range(30)]
    )
    assert_rows_equal(
        warehouse.read("curated_transactions").select("transaction_id"), [("T1",)]
    )
    assert warehouse.read("waiting_transactions").count() == 30


def test_parent_lookup_avoids_shuffle_when_parent_exceeds_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    broadcast_flags = []

    def spy_lookup(df, lookup_df, *args):
        broadcast_flags.append(fits_broadcast(lookup_df))
        return lookup(df, lookup_df, *args)

    monkeypatch.setattr(curation, "lookup", spy_lookup)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    warehouse = Warehouse(session, str(tmp_path))
    customers = [{"customer_id": f"C{i}"} for i in range(20_010)]
    transactions = [
        customer | {"transaction_id": f"T{i}"} for i, customer in enumerate(customers)
    ]
    raw = raw_layer(
        session, customers=customers[10:], transactions=transactions + transactions[:20]
    )
    warehouse.replace_all({SHOP[name].raw_name: df for name, df in raw.items()})
    build_curated(warehouse, SHOP, Curation(SHOP, warehouse.raw_layer(SHOP)))

    assert not fits_broadcast(warehouse.read("curated_customers").select("customer_id"))
    assert broadcast_flags == [True, True]
    for name, ids in {
        "waiting_transactions": range(10),
        "curated_transactions": range(10, 20_010),
    }.items():
        assert_rows_equal(
            warehouse.read(name).select("transaction_id"), [(f"T{i}",) for i in ids]
        )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, settings, codec
):
    warehouse = Warehouse(clone_session(spark, settings), str(tmp_path))
    df = warehouse.spark.range(3, numPartitions=1)
    warehouse.replace("whole", df)
    warehouse.replace_by_split(
        df.selectExpr("id", "'split' AS target_table"), {"split": ["id"]}, {"split": df}
    )
    assert [
        pq.read_metadata(f).row_group(0).column(0).compression
        for f in tmp_path.rglob("*.parquet")
    ] == [codec] * 3

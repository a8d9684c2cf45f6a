"""Tests that prefiltering reduces shuffled rows without changing results."""

from datetime import datetime

import pytest

from siftwell import Curation
from siftwell.operators.curation import with_parents_found
from siftwell.plans.curation import build_curated
from siftwell.shop import SHOP
from tests.builders import raw_layer
from tests.comparison import assert_rows_equal


def test_large_build_shuffles_only_duplicates_and_orphans(
    spark, warehouse, no_broadcast, gated_counts
):
    edge_case_rows = [
        {"transaction_id": "late", "quantity": "2", "_loaded_at": datetime(2025, 3, 9)},
        {"transaction_id": "late"},
        {"transaction_id": "mended", "status": None},
        {"transaction_id": "mended"},
        {"transaction_id": "orphan first", "customer_id": "unknown"},
        {"transaction_id": "orphan first"},
        {"transaction_id": "no customer", "customer_id": "dropped"},
        {"transaction_id": "no product", "product_id": "unknown"},
    ]
    valid_rows = [{"transaction_id": f"T{i}", "quantity": str(i)} for i in range(200)]
    customers = [{}, {"customer_id": "dropped", "country": "XX"}]
    curation = Curation(
        SHOP,
        raw_layer(spark, customers=customers, transactions=edge_case_rows + valid_rows),
    )
    build_curated(warehouse, SHOP, curation)

    assert gated_counts == [5]
    assert_rows_equal(
        warehouse.read("curated_transactions"), curation.curated("transactions")
    )
    pending_df = warehouse.read("waiting_transactions").select("transaction_id")
    assert_rows_equal(
        pending_df, [("orphan first",), ("no customer",), ("no product",)]
    )

"""Tests for duplicate account clustering, category imputation and outlier scoring."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import pytest

from siftwell.operators.clusters import connected_components
from siftwell.operators.imputation import predict_labels, words
from siftwell.operators.outlier_scores import score_transactions
from siftwell.queries import suggestions
from siftwell.shop import TRANSACTIONS
from tests.builders import make_df
from tests.comparison import assert_rows_equal, query_layer_rows


def normalize_text(text):
    return (text or "").strip(" ").encode().lower()


def test_customer_clusters_match_set_union_reference(spark, awkward_data):
    ids_by_match_key = defaultdict(set)
    cluster_by_id = {}
    customers_sql = "SELECT customer_id, name, email, signup_date FROM raw_customers WHERE customer_id IS NOT NULL"
    for customer_id, name, email, signup_date in query_layer_rows(
        awkward_data, customers_sql
    ):
        cluster_by_id[customer_id] = {customer_id}
        if b"@" in normalize_text(email):
            ids_by_match_key[normalize_text(email)].add(customer_id)
        if normalize_text(name) and signup_date is not None:
            ids_by_match_key[normalize_text(name), signup_date].add(customer_id)
    for customer_ids in ids_by_match_key.values():
        merged = set().union(
            *[cluster_by_id[customer_id] for customer_id in customer_ids]
        )
        cluster_by_id.update(dict.fromkeys(merged, merged))
    assert len(cluster_by_id["chain 0"]) == 24
    expected = [
        (customer_id, min(cluster), len(cluster))
        for customer_id, cluster in cluster_by_id.items()
    ]
    assert_rows_equal(
        suggestions.duplicate_customer_clusters(spark, awkward_data), expected
    )


def test_connected_components_maps_long_chains_and_cycles_to_min_id(spark):
    chain = random.Random(3).sample(range(200), 200)
    cycle = [*range(1000, 1100), 1000]
    edges_df = make_df(
        spark,
        "member int, root int",
        [(max(pair), min(pair)) for ids in (chain, cycle) for pair in pairwise(ids)],
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 1100)],
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_category_imputation_meets_leave_one_out_accuracy_threshold(
    spark, sample_data, scale, accuracy
):
    products = suggestions.impute_product_category(
        spark, str(sample_data / scale)
    ).collect()
    labelled = [product for product in products if product.category]
    assert (
        sum(p.predicted_category == p.category for p in labelled) / len(labelled)
        >= accuracy
    )
    assert all(
        p.filled_category == (p.category or p.predicted_category)
        and 0 < p.confidence <= 1
        for p in products
    )


def collect_predictions(spark, rows):
    predictions_df = predict_labels(
        make_df(spark, "id int, name string, kind string", rows),
        "id",
        "kind",
        "abc",
        words("name"),
    )
    return {
        row.id: (row.prediction, row.confidence) for row in predictions_df.collect()
    }


def test_prediction_does_not_depend_on_own_label(spark):
    other_rows = [
        (1, "Red KETTLE", "a"),
        (2, "blue kettle", "a"),
        (3, "red sock", "b"),
        (4, None, None),
    ]
    predictions = {
        collect_predictions(spark, [(0, "kettle", label), *other_rows])[0]
        for label in ("a", "c", None)
    }
    assert len(predictions) == 1 and predictions.pop()[0] == "a"


def test_prediction_is_null_without_other_labelled_rows(spark):
    assert collect_predictions(spark, [(1, "kettle", "a"), (2, "sock", None)]) == {
        1: (None, None),
        2: ("a", 1.0),
    }


def test_injected_outliers_score_highest_with_expected_reason(spark):
    rng = random.Random(5)

    def make_transaction(
        transaction_id,
        product_index,
        quantity=1,
        price_factor=1,
        hour=12,
        payment_method="cod",
    ):
        price = Decimal(10 * 4**product_index * price_factor)
        return (
            transaction_id,
            "C1",
            f"P{product_index}",
            quantity,
            price,
            price,
            datetime(2025, 1, 6, hour),
            payment_method,
            "completed",
        )

    inliers = [
        make_transaction(
            f"T{n}", rng.randrange(3), rng.randint(1, 2), hour=rng.randint(10, 13)
        )
        for n in range(1500)
    ]
    outliers = [
        make_transaction("quantity", 1, quantity=90),
        make_transaction("price", 0, price_factor=16),
        make_transaction("hour", 1, hour=3),
        make_transaction("payment_method", 1, payment_method=None),
        make_transaction("product", 7, price_factor=4**-6),
    ]
    scored_df = score_transactions(
        make_df(spark, TRANSACTIONS.curated_schema, inliers + outliers)
    )
    top_df = (
        scored_df.orderBy("outlier_score", ascending=False)
        .select("transaction_id", "main_reason")
        .limit(len(outliers))
    )
    assert_rows_equal(top_df, [(row[0], row[0]) for row in outliers])


def test_every_curated_transaction_gets_a_finite_score(spark, awkward_data):
    scored_df = suggestions.transaction_outlier_scores(spark, awkward_data)
    expected = query_layer_rows(
        awkward_data, "SELECT transaction_id, true FROM curated_transactions"
    )
    assert_rows_equal(
        scored_df.selectExpr("transaction_id", "outlier_score BETWEEN 0 AND 100"),
        expected,
    )

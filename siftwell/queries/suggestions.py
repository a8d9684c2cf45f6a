"""Queries for manual review: duplicate customers, imputed categories and transaction outliers."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.text import fold
from siftwell.operators.clusters import cluster_ids
from siftwell.operators.imputation import amount_bucket, predict_labels, words
from siftwell.operators.outlier_scores import score_transactions
from siftwell.queries.inputs import shop_curation
from siftwell.shop import CATEGORIES, CUSTOMERS, PRODUCTS, TRANSACTIONS
from siftwell.sources.tables import read_raw


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer IDs by matching transitively on email, or on name and signup date."""
    email = fold("email")
    name = f"nullif({fold('name')}, '')"
    # The length prefix keeps the composite key unambiguous, whatever characters its parts contain.
    match_keys = [
        f"if(contains(email, '@'), {email}, NULL)",
        f"length(signup_date) || ':' || signup_date || {name}",
    ]
    return cluster_ids(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS.key, match_keys)


def impute_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and price, to fill nulls and reveal likely mislabels."""
    products = shop_curation(spark, data_dir).curated(PRODUCTS.name)
    features = f"{words('product_name')} || {amount_bucket('price')}"
    return predict_labels(
        products, PRODUCTS.key, "category", CATEGORIES, features
    ).selectExpr(
        PRODUCTS.key,
        "label AS category",
        "prediction AS predicted_category",
        "confidence",
        "coalesce(label, prediction) AS filled_category",
    )


def transaction_outlier_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sales: int = 3,
    established_sales: int = 8,
) -> DataFrame:
    """Return each curated transaction with its outlier score, main reason and per-feature contributions."""
    return score_transactions(
        shop_curation(spark, data_dir).curated(TRANSACTIONS.name),
        min_sales,
        established_sales,
    )

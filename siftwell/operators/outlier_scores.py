"""Histogram-based outlier scores (Goldstein and Dengel, 2012).

Each feature is binned and scored by how rare its bin is relative to the most frequent one. A row's score is the
sum of its feature scores. Training is a single count aggregation, and every score can be broken down by feature.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, aliased_columns, quote, stack, struct
from siftwell.operators.frames import with_group_aggregates
from siftwell.operators.joins import KeySample, lookup
from siftwell.session import materialize


def score_rows(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add ``<feature>_surprise`` for each named bin expression, their sum ``outlier_score``, and ``main_reason``.

    A feature's score is ln(largest bin count / the row's bin count). A null bin means that the feature cannot be
    scored, and contributes 0.
    """
    binned_df = df.selectExpr(
        "*",
        *[
            f"CAST({bin_expr} AS BIGINT) AS _{name}"
            for name, bin_expr in features.items()
        ],
    )
    bins_df = binned_df.selectExpr(
        stack(struct(trait=literal(name), bin=f"_{name}") for name in features)
    )
    histograms_df = with_group_aggregates(
        bins_df.dropna().groupBy("trait", "bin").count(),
        "trait",
        fullest="max(`count`)",
    )
    model_df = materialize(
        histograms_df.selectExpr("trait", "bin", "ln(fullest / `count`) AS surprise")
    )
    scored_df = binned_df
    key_sample = KeySample(binned_df, [[f"_{name}"] for name in features])
    for name in features:
        bin_scores_df = model_df.filter(f"trait = {literal(name)}").selectExpr(
            f"bin AS _{name}", f"surprise AS {name}_surprise"
        )
        scored_df = lookup(scored_df, bin_scores_df, [f"_{name}"], "left", key_sample)
    feature_scores = [
        f"coalesce({name}_surprise, 0) AS {name}_surprise" for name in features
    ]
    reasons = ", ".join(
        struct(surprise=f"{name}_surprise", trait=literal(name)) for name in features
    )
    total_score = " + ".join(f"{name}_surprise" for name in features)
    return (
        scored_df.selectExpr(*map(quote, df.columns), *feature_scores)
        .selectExpr("*", f"{total_score} AS outlier_score")
        .selectExpr(
            "*",
            f"if(outlier_score > 0, array_max(array({reasons})).trait, NULL) AS main_reason",
        )
    )


def score_transactions(
    transactions_df: DataFrame, min_sales: int = 3, sales_cap: int = 8
) -> DataFrame:
    """Score curated transactions by amount, quantity, hour, payment method, product and relative unit price.

    A product needs ``min_sales`` sales for its median price to be reliable. Sales counts are capped at ``sales_cap``
    so that best-sellers are not scored as outliers.
    """
    transactions_df = materialize(transactions_df)
    product_stats_df = transactions_df.groupBy("product_id").agg(
        *aliased_columns(
            _sales="count(*)", _usual_price="percentile_approx(unit_price, 0.5, 1000)"
        )
    )
    price_ratio = "(unit_price + 0.01D) / (_usual_price + 0.01D)"
    features = {
        "amount": "coalesce(floor(2 * log2(total_amount + 1)), -1)",
        "quantity": "coalesce(floor(3 * log2(quantity + 1D)), -1)",
        "hour": "hour(transaction_ts)",
        "payment_method": "xxhash64(payment_method)",
        "product": f"floor(log2(least(_sales, {sales_cap})))",
        "price": f"if(_sales >= {min_sales}, floor(2 * log2({price_ratio}) + 0.5), NULL)",
    }
    scored_df = score_rows(
        lookup(transactions_df, materialize(product_stats_df), ["product_id"]), features
    )
    return scored_df.selectExpr(
        *transactions_df.columns,
        "outlier_score",
        "main_reason",
        *[f"{name}_surprise" for name in features],
    )

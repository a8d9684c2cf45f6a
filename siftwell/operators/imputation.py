"""Naive Bayes imputation of missing labels from a row's other columns.

The model consists only of counts, so subtracting a row's own label is equivalent to training without that row.
A single training pass therefore gives a leave-one-out prediction for every labelled row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, aliased_columns, quote, struct
from siftwell.functions.text import ascii_lower
from siftwell.operators.frames import with_global_aggregates
from siftwell.operators.joins import lookup, with_reliable_size_estimate
from siftwell.session import materialize

# Total pseudocount used to smooth each feature's label counts, distributed according to the label priors.
_SMOOTHING_ROWS = 3
# Log-likelihood ratios are summed as fixed-point integers so that the result is independent of summation order.
_FIXED_POINT_SCALE = "1e9"


def words(text: str) -> str:
    """Build an expression that tokenizes text into word features, lowercasing ASCII. Digits act as separators."""
    return rf"coalesce(regexp_extract_all({ascii_lower(text)}, r'[\p{{L}}\p{{M}}]++', 0), array())"


def amount_bucket(amount: str) -> str:
    """Build a feature expression that buckets an amount on a log scale, in steps of about 40 percent."""
    return f"array('#' || coalesce(CAST(floor(2 * log2({amount})) AS STRING), 'none'))"


def predict_labels(
    df: DataFrame, key: str, label: str, labels: Sequence[str], features: str
) -> DataFrame:
    """Predict one of ``labels`` per key from the ``features`` array; return ``label``, ``prediction``, ``confidence``."""
    df = materialize(
        df.selectExpr(
            quote(key),
            f"{quote(label)} AS label",
            f"array_distinct({features}) AS clues",
        )
    )
    label_indices = range(len(labels))
    scores = {f"score_{i}": _log_odds(i, label_indices) for i in label_indices}
    candidates = ", ".join(
        struct(score=score, label=literal(value))
        for score, value in zip(scores, labels)
    )
    softmax_denominator = " + ".join(
        f"coalesce(exp({score} - best.score), 0)" for score in scores
    )
    return (
        _features_with_label_counts(df, key, labels)
        .groupBy(key, "label")
        .agg(*aliased_columns(**scores))
        .selectExpr("*", f"array_max(array({candidates})) AS best")
        .selectExpr(
            quote(key),
            "label",
            "if(best.score IS NULL, NULL, best.label) AS prediction",
            f"try_divide(1, {softmax_denominator}) AS confidence",
        )
    )


def _features_with_label_counts(
    df: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Explode each row's features and add leave-one-out label counts.

    ``overall_<n>`` counts all other rows with the n-th label, and ``seen_<n>`` those that also share the feature.
    """
    has_label = {
        i: f"CAST(label <=> {literal(value)} AS INT)" for i, value in enumerate(labels)
    }
    features_df = df.selectExpr(quote(key), "label", "explode_outer(clues) AS clue")
    counts_df = features_df.groupBy("clue").agg(
        *aliased_columns(
            **{f"seen_{i}": f"sum({flag})" for i, flag in has_label.items()}
        )
    )
    label_totals = {f"overall_{i}": f"sum({flag})" for i, flag in has_label.items()}
    return with_global_aggregates(
        lookup(features_df, with_reliable_size_estimate(counts_df), ["clue"], "left"),
        df,
        **label_totals,
    ).selectExpr(
        quote(key),
        "label",
        *[
            f"coalesce(seen_{i} - {flag}, 0) AS seen_{i}"
            for i, flag in has_label.items()
        ],
        *[f"overall_{i} - {flag} AS overall_{i}" for i, flag in has_label.items()],
    )


def _log_odds(label_index: int, label_indices: range) -> str:
    """Build the aggregate expression for one label's score: its log prior plus the log lift of each feature.

    A label that appears in no other row has a null prior and therefore a null score.
    """
    feature_total, total = (
        " + ".join(f"{prefix}_{i}" for i in label_indices)
        for prefix in ("seen", "overall")
    )
    prior = f"try_divide(nullif(overall_{label_index}, 0), {total})"
    lift = f"(seen_{label_index} / {prior} + {_SMOOTHING_ROWS}) / ({feature_total} + {_SMOOTHING_ROWS})"
    return f"ln(max({prior})) + sum(CAST(ln({lift}) * {_FIXED_POINT_SCALE} AS BIGINT)) / {_FIXED_POINT_SCALE}"

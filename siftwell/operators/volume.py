"""Row count time series and volume anomaly detection.

Rows are aggregated to daily counts first, so the size of a series is bounded by its date range regardless of input
size. Window functions are only applied to these aggregated series.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from siftwell.functions.numbers import Moments, square
from siftwell.functions.parsing import as_time
from siftwell.functions.sql import literal, aliased_columns, names, quote, struct
from siftwell.operators.frames import with_global_aggregates
from siftwell.session import materialize

DEVIATIONS = 3

_MOMENT_AGGREGATES = {
    "series_length": "count(*)",
    "series_total": "sum(row_count)",
    "series_squares": f"sum({square('row_count')})",
}
_SERIES_MOMENTS = Moments(*_MOMENT_AGGREGATES)


def event_day(df: DataFrame, column: str, formats: Sequence[str] = ()) -> str:
    """Build a SQL expression that converts a string or typed time column to a date."""
    return f"CAST({as_time(quote(column), dict(df.dtypes)[column], formats)} AS DATE)"


def daily_counts(
    df: DataFrame, column: str, keys: Sequence[str] = (), formats: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``keys`` and ``event_day``, omitting rows with no event time and days with no rows."""
    event_days_df = df.selectExpr(
        *map(quote, keys), f"{event_day(df, column, formats)} AS event_day"
    )
    # A filter on the day would be pushed below the projection and parse every value twice.
    return (
        event_days_df.groupBy(*keys, "event_day")
        .agg(*aliased_columns(row_count="count(event_day)"))
        .filter("row_count > 0")
    )


def with_z_scores(
    series_df: DataFrame, keys: Sequence[str] = (), num_stddevs: float = DEVIATIONS
) -> DataFrame:
    """Score each ``row_count`` against the mean and population standard deviation of its whole series, itself included."""
    if keys:
        window_exprs = [
            f"{agg_expr} OVER (PARTITION BY {names(keys)}) AS {name}"
            for name, agg_expr in _MOMENT_AGGREGATES.items()
        ]
        moments_df = series_df.selectExpr("*", *window_exprs)
    else:
        moments_df = with_global_aggregates(series_df, **_MOMENT_AGGREGATES)
    return moments_df.selectExpr(
        "* EXCEPT (series_squares)",
        f"{_SERIES_MOMENTS.mean} AS series_mean",
        f"{_SERIES_MOMENTS.deviation} AS series_sd",
        f"{_SERIES_MOMENTS.mean} - {num_stddevs} * {_SERIES_MOMENTS.deviation} AS expected_low",
        f"{_SERIES_MOMENTS.mean} + {num_stddevs} * {_SERIES_MOMENTS.deviation} AS expected_high",
        f"{_SERIES_MOMENTS.z_score('row_count')} AS z_score",
        f"{_SERIES_MOMENTS.is_outlier('row_count', num_stddevs)} AS is_anomaly",
    )


def keyed_anomalies(
    series_df: DataFrame, keys: Sequence[str], min_distance: int = 0
) -> DataFrame:
    """Return the outliers in each key's series that also differ from its mean by at least ``min_distance`` rows."""
    distance_predicate = f"abs(series_length * row_count - series_total) >= {min_distance} * series_length"
    return (
        with_z_scores(series_df, keys)
        .filter(f"{distance_predicate} AND is_anomaly")
        .selectExpr(
            *series_df.columns,
            "series_length AS series_days",
            "series_mean",
            "series_sd",
            "z_score",
        )
    )


def rolling_anomalies(
    daily_df: DataFrame,
    window_days: int = 28,
    min_days: int = 14,
    num_stddevs: float = DEVIATIONS,
) -> DataFrame:
    """Test each calendar day, including empty ones, against a baseline of the non-empty days in the preceding window."""
    baseline_aggregates = {
        name: f"{agg_expr} FILTER (WHERE days_ahead > 0)"
        for name, agg_expr in _MOMENT_AGGREGATES.items()
    }
    return (
        with_global_aggregates(daily_df, last_day="max(event_day)")
        .selectExpr(
            "*",
            f"explode(sequence(0, least({window_days}, datediff(last_day, event_day)))) AS days_ahead",
        )
        .selectExpr(
            "date_add(event_day, days_ahead) AS event_day", "days_ahead", "row_count"
        )
        .groupBy("event_day")
        .agg(
            *aliased_columns(
                own_rows="sum(if(days_ahead = 0, row_count, 0))", **baseline_aggregates
            )
        )
        .filter(f"series_length >= {max(min_days, 1)}")
        .selectExpr(
            "event_day",
            "own_rows AS row_count",
            "CAST(series_length AS INT) AS baseline_days",
            f"{_SERIES_MOMENTS.mean} AS baseline_mean",
            f"{_SERIES_MOMENTS.deviation} AS baseline_sd",
            f"{_SERIES_MOMENTS.is_outlier('own_rows', num_stddevs)} AS is_anomaly",
        )
    )


def clipped_anomalies(
    daily_df: DataFrame, num_stddevs: float = DEVIATIONS
) -> DataFrame:
    """Apply sigma clipping until no outliers remain; ``removed_in`` is the iteration in which a day was clipped.

    The remaining days are always those with a count in one range, so each iteration is a single small aggregation.
    """
    daily_df = materialize(daily_df)
    remaining_df, when_clauses = daily_df, []
    mean = stddev = 0.0
    while True:
        num_days, total, sum_squares, min_count, max_count = remaining_df.selectExpr(
            *_MOMENT_AGGREGATES.values(), "min(row_count)", "max(row_count)"
        ).first()
        if not num_days:
            break
        # Keep a count if abs(num_days * count - total) <= scaled_threshold; integer arithmetic makes this exact.
        scaled_variance = num_days * int(sum_squares) - total**2
        mean = total / num_days
        stddev = math.sqrt(scaled_variance) / num_days
        scaled_threshold = math.isqrt(
            math.floor(Fraction(str(num_stddevs)) ** 2 * scaled_variance)
        )
        low = max(min_count, -((scaled_threshold - total) // num_days))
        high = min(max_count, (total + scaled_threshold) // num_days)
        if (low, high) == (min_count, max_count):
            break
        range_predicate = f"row_count BETWEEN {low} AND {high}"
        when_clauses.append(
            f"WHEN NOT {range_predicate} THEN {_clipping_result_struct(len(when_clauses) + 1, mean, stddev)}"
        )
        remaining_df = daily_df.filter(range_predicate)
    when_clauses.append(f"WHEN true THEN {_clipping_result_struct(None, mean, stddev)}")
    return daily_df.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS verdict"
    ).selectExpr(*daily_df.columns, "verdict.*")


def _clipping_result_struct(removed_in: int | None, mean: float, stddev: float) -> str:
    return struct(
        removed_in=f"CAST({literal(removed_in)} AS INT)",
        baseline_mean=literal(mean),
        baseline_sd=literal(stddev),
    )

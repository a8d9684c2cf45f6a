"""Tests for outlier detection, baselines and forecasts on daily time series."""

import math
import statistics
from datetime import date, timedelta

import pytest

from siftwell.operators.forecast import forecast_volume
from siftwell.operators.volume import (
    clipped_anomalies,
    rolling_anomalies,
    with_z_scores,
)
from siftwell.queries.monitoring import daily_volume, forecast_daily_volume
from tests.builders import make_daily_series
from tests.comparison import assert_rows_equal, collect_rows

FIRST_DAY = date(2025, 4, 14)
LAST_DAY = date(2025, 4, 27)


def detect_outliers(spark, counts):
    return (
        with_z_scores(make_daily_series(spark, counts))
        .filter("is_anomaly")
        .select("row_count", "z_score")
    )


def test_spikes_and_dips_are_scored_with_population_stddev(spark):
    assert_rows_equal(detect_outliers(spark, [5] * 10 + [200]), [(200, math.sqrt(10))])
    assert_rows_equal(
        detect_outliers(spark, [10**12] * 10 + [0, 1]), [(1, -math.sqrt(10))]
    )


@pytest.mark.parametrize("counts", [[], [7], [5] * 10, [3] * 9 + [1_000_003]])
def test_constant_series_and_z_score_of_exactly_three_are_not_flagged(spark, counts):
    assert collect_rows(detect_outliers(spark, counts)) == []


def test_zero_volume_day_is_flagged_against_rolling_baseline(spark):
    result_df = rolling_anomalies(make_daily_series(spark, [5] * 14 + [0, 5]))
    assert_rows_equal(
        result_df,
        [
            (date(2025, 1, 20), 0, 14, 5.0, 0.0, True),
            (date(2025, 1, 21), 5, 14, 5.0, 0.0, False),
        ],
    )


def test_sigma_clipping_removes_outliers_iteratively(spark):
    clipped_df = clipped_anomalies(
        make_daily_series(spark, [100] * 30 + [10**6, 10**4, 1])
    )
    assert set(collect_rows(clipped_df.select("row_count", "removed_in"))) == {
        (10**6, 1),
        (10**4, 2),
        (1, 3),
        (100, None),
    }
    assert collect_rows(clipped_anomalies(make_daily_series(spark, []))) == []


def test_forecast_is_robust_to_spikes_and_outages_and_has_no_lookahead(spark):
    true_counts = [
        round(2000 * 1.004**day * (1.3 if day % 7 >= 5 else 1)) for day in range(112)
    ]
    training_counts = [
        {20: 0, 21: 0, 40: 30_000, 90: 50}.get(day, count)
        for day, count in enumerate(true_counts[:98])
    ]
    date_outlier_df = make_daily_series(spark, [3], date(1970, 1, 1))

    def collect_forecast(holdout_counts):
        daily_df = make_daily_series(spark, training_counts + holdout_counts).union(
            date_outlier_df
        )
        return (
            forecast_volume(daily_df, FIRST_DAY, LAST_DAY)
            .orderBy("event_day")
            .collect()
        )

    baseline = collect_forecast(true_counts[98:])
    perturbed = collect_forecast([0, 2 * true_counts[99], *true_counts[100:]])
    assert [day.expected_rows for day in baseline] == pytest.approx(
        true_counts[98:], rel=0.01
    )
    assert [day.expected_rows for day in baseline] == [
        day.expected_rows for day in perturbed
    ]
    assert [day.event_day for day in baseline + perturbed if day.is_anomaly] == [
        FIRST_DAY,
        FIRST_DAY + timedelta(days=1),
    ]


def test_forecast_is_null_without_history(spark):
    forecast_df = forecast_volume(
        make_daily_series(spark, [4], FIRST_DAY), FIRST_DAY, FIRST_DAY
    )
    assert collect_rows(forecast_df) == [(FIRST_DAY, 4, None, None, None, None)]


def test_forecast_outperforms_median_baseline_on_holdout_days(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    median_count = statistics.median(
        count
        for day, count in collect_rows(daily_volume(spark, data_dir))
        if day < FIRST_DAY
    )
    forecast_rows = forecast_daily_volume(spark, data_dir).collect()
    median_abs_error = statistics.median(
        abs(day.row_count - day.expected_rows) for day in forecast_rows
    )
    assert median_abs_error <= 0.3 * statistics.median(
        abs(day.row_count - median_count) for day in forecast_rows
    )
    assert 1 <= sum(day.is_anomaly for day in forecast_rows) <= 3
    assert all(day.expected_high < 1.5 * day.expected_rows for day in forecast_rows)

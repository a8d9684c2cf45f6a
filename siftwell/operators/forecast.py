"""Daily volume forecasting that is robust to spikes, outages and outlier dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from siftwell.functions.sql import literal, aliased_columns
from siftwell.operators.frames import union_all, values_frame, with_global_aggregates
from siftwell.session import materialize

# Lags used to estimate growth, counted in observations of the same weekday.
_GROWTH_LAGS = (1, 2, 4, 6, 8, 12)
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_DEVIATION = 1.4826
_RANGE_DEVIATIONS = 4
_MIN_RELATIVE_RANGE = 0.1


def forecast_volume(daily_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each day's actual ``row_count`` and its expected range, forecast from the days before the period.

    The log count is modelled as a linear trend plus a level for each weekday. Growth, levels and spread are all
    estimated with medians. The range is never narrower than Poisson noise alone would make it.
    """
    daily_df = materialize(daily_df)
    model_df = with_global_aggregates(
        _with_calendar_features(
            _fill_missing_days(daily_df, start_date, end_date), start_date
        ),
        _fit_volume_model(
            _with_calendar_features(daily_df, start_date).filter("day_no < 0")
        ),
        growth="max(growth)",
        levels="map_from_entries(collect_set((weekday, level)))",
        usual_level="median(detrended)",
        spread=f"{_MAD_TO_DEVIATION} * median(abs(detrended - level))",
        lowest="min(volume) - 1",
        highest="max(volume) + 1",
    )
    # Clamp the forecast so that a trend fitted on a few old days is not extrapolated across years.
    log_volume = "least(greatest(coalesce(levels[weekday], usual_level) + growth * day_no, lowest), highest)"
    log_margin = f"greatest({_RANGE_DEVIATIONS} * greatest(spread, 1 / sqrt(expected_rows)), {_MIN_RELATIVE_RANGE})"
    return (
        model_df.selectExpr(
            "event_day", "row_count", f"exp({log_volume}) AS expected_rows", "spread"
        )
        .selectExpr(
            "* EXCEPT (spread)",
            f"expected_rows / exp({log_margin}) AS expected_low",
            f"expected_rows * exp({log_margin}) AS expected_high",
        )
        .selectExpr(
            "*", "row_count < expected_low OR row_count > expected_high AS is_anomaly"
        )
    )


def _fill_missing_days(
    daily_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the row count for every day in the period, filling missing days with 0."""
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    observed_df = daily_df.filter(
        f"event_day BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    combined_df = union_all(
        [values_frame(daily_df.sparkSession, "event_day", days), observed_df]
    )
    return combined_df.groupBy("event_day").agg(
        *aliased_columns(row_count="coalesce(sum(row_count), 0)")
    )


def _with_calendar_features(daily_df: DataFrame, origin: date) -> DataFrame:
    return daily_df.selectExpr(
        "*",
        "weekday(event_day) AS weekday",
        f"datediff(event_day, {literal(origin)}) AS day_no",
    )


def _fit_volume_model(train_df: DataFrame) -> DataFrame:
    """Compute each day's log ``volume``, the daily ``growth``, the ``detrended`` volume and the weekday ``level``."""
    train_df = train_df.selectExpr("weekday", "day_no", "ln(row_count) AS volume")
    weekday_window = "OVER (PARTITION BY weekday ORDER BY day_no)"
    slopes = ", ".join(
        f"(volume - lag(volume, {lag}) {weekday_window}) / (day_no - lag(day_no, {lag}) {weekday_window})"
        for lag in _GROWTH_LAGS
    )
    slopes_df = train_df.selectExpr(f"array({slopes}) AS slopes").selectExpr(
        "explode(slopes) AS slope"
    )
    growth = literal(slopes_df.selectExpr("coalesce(median(slope), 0)").first()[0])
    detrended_df = train_df.selectExpr(
        "*", f"{growth} AS growth", f"volume - {growth} * day_no AS detrended"
    )
    return detrended_df.selectExpr(
        "*", "median(detrended) OVER (PARTITION BY weekday) AS level"
    )

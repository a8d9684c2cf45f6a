"""Queries that monitor transaction volume, timeliness and drift."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.sql import literal
from siftwell.operators import accuracy, drift, timeliness, volume
from siftwell.operators.forecast import forecast_volume
from siftwell.operators.frames import union_labelled
from siftwell.operators.movers import explain_anomalies
from siftwell.queries.inputs import shop_curation, transactions_with_parent_column
from siftwell.shop import CUSTOMERS, MAX_STALENESS_DAYS, PRODUCTS, SHOP, TRANSACTIONS
from siftwell.sources.tables import RawLayer, read_raw

RECENT_FROM = datetime(2025, 4, 14)

_TIME_COLUMN = "transaction_ts"


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions per calendar day."""
    return volume.daily_counts(read_raw(spark, data_dir, TRANSACTIONS), _TIME_COLUMN)


def rolling_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's volume with a trailing four-week window, including days with no data."""
    return volume.rolling_anomalies(daily_volume(spark, data_dir))


def clipped_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume anomalies masked by larger spikes by iteratively removing outliers until none remain."""
    return volume.clipped_anomalies(daily_volume(spark, data_dir))


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 4, 14),
    last_day: date = date(2025, 4, 27),
) -> DataFrame:
    """Compare recent daily volume with a forecast fitted to the trend and weekly seasonality of earlier days."""
    return forecast_volume(daily_volume(spark, data_dir), first_day, last_day)


def product_volume_anomalies(
    spark: SparkSession, data_dir: str, *, min_distance: int = 5
) -> DataFrame:
    """Detect spikes and dips in daily volume per product, which the overall total can mask."""
    sales = read_raw(spark, data_dir, TRANSACTIONS).filter("product_id IS NOT NULL")
    return volume.keyed_anomalies(
        volume.daily_counts(sales, _TIME_COLUMN, ["product_id"]),
        ["product_id"],
        min_distance,
    )


def anomaly_drivers(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the customers, products, payment methods and statuses whose volume changed most in each anomaly."""
    columns = ["customer_id", "product_id", "payment_method", "status"]
    return explain_anomalies(
        read_raw(spark, data_dir, TRANSACTIONS), _TIME_COLUMN, columns, top
    )


def revenue_anomalies_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from completed transactions and flag days outside the IQR bounds."""
    transactions = shop_curation(spark, data_dir).curated(TRANSACTIONS.name)
    revenue_expr = "if(status = 'completed', total_amount, NULL)"
    return accuracy.flag_daily_revenue_outliers(
        transactions, volume.event_day(transactions, _TIME_COLUMN), revenue_expr
    )


def load_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage, duplicate percentage and freshness lag per raw table and load."""
    raw = RawLayer(spark, data_dir, SHOP)
    return union_labelled(
        {
            table.name: timeliness.load_metrics(raw[table.name], table)
            for table in SHOP.tables
        }
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival lag per day to show when daily figures can be considered complete."""
    lags = timeliness.arrival_lags(
        read_raw(spark, data_dir, TRANSACTIONS), TRANSACTIONS, _TIME_COLUMN
    )
    return lags.withColumnsRenamed(
        {"row_count": "transactions", "late_rows": "late_transactions"}
    )


def freshness_by_segment(
    spark: SparkSession, data_dir: str, *, clock: datetime = datetime(2025, 4, 29)
) -> DataFrame:
    """Measure transaction freshness by country and payment method."""
    transactions = transactions_with_parent_column(
        shop_curation(spark, data_dir), CUSTOMERS.name, "country"
    )
    segment_columns = ["country", "payment_method"]
    return timeliness.segment_freshness(
        transactions.fillna("unknown", segment_columns),
        segment_columns,
        _TIME_COLUMN,
        clock,
        MAX_STALENESS_DAYS,
    )


def value_mix_drift(
    spark: SparkSession, data_dir: str, *, recent_from: datetime = RECENT_FROM
) -> DataFrame:
    """Measure recent drift in payment method, status and quantity using the population stability index."""
    transactions = shop_curation(spark, data_dir).curated(TRANSACTIONS.name)
    columns = ["payment_method", "status", "quantity"]
    return drift.population_stability(
        transactions, columns, f"{_TIME_COLUMN} >= {literal(recent_from)}"
    )


def price_drift(
    spark: SparkSession, data_dir: str, *, recent_from: datetime = RECENT_FROM
) -> DataFrame:
    """Measure recent drift in the unit price distribution of each category."""
    transactions = transactions_with_parent_column(
        shop_curation(spark, data_dir), PRODUCTS.name, "category"
    )
    is_recent = f"{_TIME_COLUMN} >= {literal(recent_from)}"
    return drift.distribution_shift(
        transactions.fillna("unknown", ["category"]),
        "category",
        "unit_price",
        is_recent,
    )

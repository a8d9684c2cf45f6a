"""Synthetic shop data of any size for trying out the jobs. Values are deterministic given a row number and a seed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from siftwell import shop
from siftwell.functions.numbers import deterministic_random
from siftwell.functions.sql import literal
from siftwell.functions.times import DAY
from siftwell.operators import defects
from siftwell.operators.curation import text_columns

_GIVEN_NAMES = (
    "Anong",
    "Bayu",
    "Chau",
    "Dewi",
    "Farid",
    "Hana",
    "Jun",
    "Ligaya",
    "Minh",
    "Ravi",
    "Siti",
    "Wen",
)
_FAMILY_NAMES = (
    "Abdullah",
    "Bautista",
    "Chaiyo",
    "Goh",
    "Hartono",
    "Lim",
    "Pham",
    "Rahman",
    "Santos",
    "Wijaya",
)


@dataclass(frozen=True)
class ShopSize:
    """The number of distinct rows per table and the number of days the transactions span."""

    customers: int = 500
    products: int = 150
    transactions: int = 10_000
    days: int = 61


def generate_clean_shop(
    spark: SparkSession, size: ShopSize, today: date, seed: int
) -> dict[str, DataFrame]:
    """Generate typed tables that pass every rule. The transaction date range ends on ``today``."""

    def random_int(salt: str, low: int, high: int) -> str:
        return f"({low} + floor({deterministic_random('id', seed, salt)} * {high - low + 1}))"

    def random_choice(salt: str, choices: Sequence[str]) -> str:
        return f"get({literal(choices)}, CAST({random_int(salt, 0, len(choices) - 1)} AS INT))"

    def format_key(prefix: str, number_expr: str) -> str:
        return f"format_string('{prefix}%09d', {number_expr})"

    def generate_ids(count: int) -> DataFrame:
        return spark.range(1, count + 1)

    name_expr = f"{random_choice('given name', _GIVEN_NAMES)} || ' ' || {random_choice('family name', _FAMILY_NAMES)}"
    price_expr = f"CAST({random_int('price', 500, 50_000)} * 0.01 AS DECIMAL(10, 2))"
    quantity_expr = f"CAST({random_int('quantity', 1, 5)} AS INT)"
    start_ts_expr = (
        f"CAST({literal(today - timedelta(days=size.days - 1))} AS TIMESTAMP_NTZ)"
    )
    return {
        "customers": generate_ids(size.customers).selectExpr(
            f"{format_key('C', 'id')} AS customer_id",
            f"{name_expr} AS name",
            f"replace(lower({name_expr}), ' ', '.') || id || '@shop.example' AS email",
            f"date_sub({literal(today)}, CAST({random_int('signup', size.days, size.days + 999)} AS INT)) AS signup_date",
            f"{random_choice('country', shop.COUNTRIES)} AS country",
        ),
        "products": generate_ids(size.products).selectExpr(
            f"{format_key('P', 'id')} AS product_id",
            "'Article ' || id AS product_name",
            f"{random_choice('category', shop.CATEGORIES)} AS category",
            f"{price_expr} AS price",
        ),
        "transactions": generate_ids(size.transactions).selectExpr(
            f"{format_key('T', 'id')} AS transaction_id",
            f"{format_key('C', random_int('customer', 1, size.customers))} AS customer_id",
            f"{format_key('P', random_int('product', 1, size.products))} AS product_id",
            f"{quantity_expr} AS quantity",
            f"{price_expr} AS unit_price",
            f"CAST({quantity_expr} * {price_expr} AS DECIMAL(12, 2)) AS total_amount",
            f"{start_ts_expr} + INTERVAL 1 SECOND * {random_int('time', 0, size.days * DAY - 1)} AS transaction_ts",
            f"{random_choice('payment', shop.PAYMENT_METHODS)} AS payment_method",
            f"{random_choice('status', shop.STATUSES)} AS status",
        ),
    }


def generate_dirty_shop(
    spark: SparkSession, size: ShopSize, today: date, seed: int
) -> dict[str, DataFrame]:
    """Generate the tables as strings with labelled nulls, duplicates, dollar signs, orphans, a spike and a 5-day lag."""
    defects_by_table = {
        "customers": [
            defects.null_values("null_email", 0.04, "email"),
            defects.duplicate_row(0.012),
        ],
        "products": [
            defects.null_values("null_category", 1 / 6, "category"),
            defects.dollar_prefix(0.03, "price"),
            defects.duplicate_row(0.027),
        ],
        "transactions": [
            defects.orphan_key("orphan_customer", 0.03, "customer_id", "C-missing"),
            defects.orphan_key("orphan_product", 0.03, "product_id", "P-missing"),
            defects.null_values("null_amounts", 0.01, "quantity", "total_amount"),
            defects.null_values("null_payment_method", 0.2, "payment_method"),
            defects.one_day_spike(
                0.2, "transaction_ts", today - timedelta(days=size.days // 2)
            ),
            defects.shift_timestamps_back("transaction_ts", days=5),
            defects.duplicate_row(0.00125),
        ],
    }
    return {
        name: defects.inject(
            text_columns(df, shop.SHOP[name]),
            shop.SHOP[name],
            defects_by_table[name],
            seed,
        )
        for name, df in generate_clean_shop(spark, size, today, seed).items()
    }

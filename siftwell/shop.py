"""Built-in suite for an online shop, with 34 rules covering customers, products and transactions."""

from siftwell.model import Field, Suite, Table, VolumeWatch
from siftwell.rules import (
    ForeignKey,
    Fresh,
    InDomain,
    NullShare,
    Positive,
    Required,
    Time,
    Unique,
)

# Allowed values for the categorical columns.
COUNTRIES = ("ID", "SG", "MY", "PH", "VN", "TH")
CATEGORIES = ("electronics", "apparel", "home", "beauty", "sports")
PAYMENT_METHODS = ("credit_card", "e_wallet", "bank_transfer", "cod")
STATUSES = ("completed", "refunded", "cancelled", "pending")

MAX_STALENESS_DAYS = 2.0

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id"),
        Field("name"),
        Field("email"),
        Field("signup_date", "date"),
        Field("country"),
    ),
    (
        NullShare(1, "customers", "email", 0.05),
        Required(2, "customers", "customer_id"),
        Unique(3, "customers", "customer_id"),
        Required(4, "customers", "name"),
        Required(5, "customers", "signup_date"),
        Time(6, "customers", "signup_date", check_name="validity_date_castable"),
        Required(7, "customers", "country"),
        InDomain(8, "customers", "country", COUNTRIES),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("price", "decimal(10,2)", strip="$"),
    ),
    (
        NullShare(9, "products", "category", 0.20),
        Required(10, "products", "product_id"),
        Unique(11, "products", "product_id"),
        Required(12, "products", "product_name"),
        InDomain(13, "products", "category", CATEGORIES),
        Required(14, "products", "price"),
        Positive(
            15, "products", "price", strip="$", check_name="validity_price_castable"
        ),
    ),
)

TRANSACTIONS = Table(
    "transactions",
    (
        Field("transaction_id"),
        Field("customer_id"),
        Field("product_id"),
        Field("quantity", "int"),
        Field("unit_price", "decimal(10,2)"),
        Field("total_amount", "decimal(12,2)"),
        Field("transaction_ts", "timestamp_ntz"),
        Field("payment_method"),
        Field("status"),
    ),
    (
        NullShare(16, "transactions", "quantity", 0.02),
        NullShare(17, "transactions", "total_amount", 0.02),
        NullShare(18, "transactions", "payment_method", 0.25),
        Required(19, "transactions", "transaction_id"),
        Unique(20, "transactions", "transaction_id"),
        Required(21, "transactions", "customer_id"),
        Required(22, "transactions", "product_id"),
        Positive(23, "transactions", "quantity"),
        Required(24, "transactions", "unit_price"),
        Positive(25, "transactions", "unit_price"),
        Positive(26, "transactions", "total_amount"),
        Required(27, "transactions", "transaction_ts"),
        Time(28, "transactions", "transaction_ts"),
        InDomain(29, "transactions", "payment_method", PAYMENT_METHODS),
        Required(30, "transactions", "status"),
        InDomain(31, "transactions", "status", STATUSES),
        ForeignKey(32, "transactions", "customer_id", "customers", "customer_id"),
        ForeignKey(33, "transactions", "product_id", "products", "product_id"),
        Fresh(
            34,
            "transactions",
            "transaction_ts",
            MAX_STALENESS_DAYS,
            row_noun="transaction",
        ),
    ),
)

SHOP = Suite(
    (CUSTOMERS, PRODUCTS, TRANSACTIONS),
    VolumeWatch("transactions", "transaction_ts", "daily_transaction_count"),
)

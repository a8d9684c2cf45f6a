"""Builders for small test tables. All names and addresses are fictional."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell import Table
from siftwell.shop import SHOP

LOADED_AT = datetime(2025, 3, 2, 2)

CLEAN_ROWS = {
    "customers": {
        "customer_id": "C1",
        "name": "Dewi Lim",
        "email": "dewi@shop.example",
        "signup_date": "2025-01-01",
        "country": "SG",
    },
    "products": {
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "home",
        "price": "10.00",
    },
    "transactions": {
        "transaction_id": "T1",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10.00",
        "total_amount": "10.00",
        "transaction_ts": "2025-03-01 10:00:00",
        "payment_method": "cod",
        "status": "completed",
    },
}


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_records(
    table_name: str, changes: Iterable[Mapping], first_seq: int = 1
) -> list[dict]:
    """Build one raw record per change by overriding a clean row's values, numbered in load order."""
    defaults = CLEAN_ROWS[table_name] | {"_loaded_at": LOADED_AT}
    return [
        {"_seq": seq} | defaults | dict(change)
        for seq, change in enumerate(changes, start=first_seq)
    ]


def make_raw_table(spark: SparkSession, table: Table, *changes: Mapping) -> DataFrame:
    return make_df(spark, table.raw_schema, make_raw_records(table.name, changes))


def raw_layer(
    spark: SparkSession, **changes: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Build the shop's raw tables. Tables not listed in ``changes`` default to one clean row."""
    return {
        table.name: make_raw_table(spark, table, *changes.get(table.name, [{}]))
        for table in SHOP.tables
    }


def make_daily_series(
    spark: SparkSession, counts: Sequence[int], start_date: date = date(2025, 1, 6)
) -> DataFrame:
    """Build row counts for consecutive days, omitting days with a count of 0."""
    rows = [
        (start_date + timedelta(days=offset), count)
        for offset, count in enumerate(counts)
        if count
    ]
    return make_df(spark, "event_day date, row_count bigint", rows)

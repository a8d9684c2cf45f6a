"""Read-only access to the tables of a warehouse, or of any folder of ``<table>.parquet`` files."""

from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from siftwell import history
from siftwell.model import Suite, Table
from siftwell.sources.warehouse import MissingTableError, Warehouse


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table, which must exist. Passing a schema avoids a Spark job for schema inference."""
    warehouse = Warehouse(spark, folder)
    if schema and not warehouse.exists(name):
        raise MissingTableError(name, folder)
    return warehouse.read(name, schema)


def read_raw(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a source table from the raw layer, where values are stored as strings."""
    return read_table(spark, folder, table.raw_name, table.raw_schema)


class RawLayer(Mapping[str, DataFrame]):
    """Mapping of a suite's table names to their raw DataFrames, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str, suite: Suite):
        self._names = [table.name for table in suite.tables]
        self._open = cache(lambda name: read_raw(spark, folder, suite[name]))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_history(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named history tables."""
    return [read_table(spark, folder, name, history.SCHEMAS[name]) for name in names]

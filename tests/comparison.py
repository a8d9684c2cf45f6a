"""Helpers for comparing Spark results with expected rows or DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwell.queries import sql


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def query_layer_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB SELECT over the folder's tables and the layers defined on them, and return its rows."""
    return connect(folder).execute(sql.with_shared_ctes(query)).fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(r) if isinstance(r, DataFrame) else r, key=_row_sort_key)
        for r in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, folder: str) -> None:
    """Assert that the result has the same columns, types and rows as the named query's SQL run in DuckDB."""
    actual = result_df.toArrow()
    expected = connect(folder).sql(sql.load_statement(query_name)).to_arrow_table()
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert getattr(left.type, "value_type", left.type) == getattr(
            right.type, "value_type", right.type
        ), left.name
    assert_rows_equal(_arrow_to_tuples(actual), _arrow_to_tuples(expected))

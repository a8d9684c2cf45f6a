"""Helpers for safely quoting identifiers and escaping literals in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, columns))


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ``, in UTC if timezone-aware."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case str():
            # An unescaped ${...} would be replaced by Spark's variable substitution.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case datetime() if value.tzinfo:
            return literal(value.astimezone(UTC).replace(tzinfo=None))
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def stack(structs: Iterable[str]) -> str:
    """Build a generator that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def as_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator so predicate pushdown cannot duplicate it in a filter."""
    return f"explode(array({expression}))"


def labels_where(conditions: dict[object, str], element_type: str = "STRING") -> str:
    """Build an array of the labels whose condition is true, preserving their order."""
    empty_array = f"CAST(array() AS ARRAY<{element_type}>)"
    parts = [
        f"if({condition}, array({literal(label)}), {empty_array})"
        for label, condition in conditions.items()
    ]
    return f"concat({', '.join(parts)})" if parts else empty_array


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased Columns for use with ``agg``."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]

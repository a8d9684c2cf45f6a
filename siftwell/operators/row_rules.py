"""Row-level validation: flag the rules each row fails and determine whether it is valid."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from siftwell.functions.sql import labels_where, quote
from siftwell.model import Table
from siftwell.rules import Custom, RowRule


class MissingColumnError(ValueError):
    """Raised when a rule references a column that is missing from its table."""


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if a column is missing, which could otherwise look like a passed check."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise MissingColumnError(
            f"table {table_name} lacks the ruled columns {', '.join(missing_columns)}"
        )


def flag_name(rule: RowRule) -> str:
    """Return the name of the flag column that ``with_failure_flags`` adds for the rule."""
    return f"_failed_{rule.number}".replace("-", "minus_")


def with_failure_flags(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add one non-null boolean column per rule, true where the row fails that rule."""
    for rule in rules:
        require_columns(df, rule.table, rule.columns)
    column_types = dict(df.dtypes)
    builtin_rules = [rule for rule in rules if not isinstance(rule, Custom)]
    flagged_df = df.selectExpr(
        "*",
        *[
            f"{rule.failure(column_types[rule.column])} AS {flag_name(rule)}"
            for rule in builtin_rules
        ],
    )
    for rule in rules:
        if isinstance(rule, Custom):
            column = flagged_df[quote(rule.column)]
            flagged_df = flagged_df.withColumn(
                flag_name(rule),
                column.isNotNull() & ~rule.predicate(column).eqNullSafe(True),
            )
    return flagged_df


def _any_failure_expr(rules: Sequence[RowRule]) -> str:
    return " OR ".join(map(flag_name, rules)) or "false"


def with_validity(df: DataFrame, table: Table) -> DataFrame:
    """Add ``is_valid``. Duplicate keys, orphaned foreign keys and tolerated nulls do not invalidate a row."""
    is_valid_expr = f"NOT ({_any_failure_expr(table.gate_rules)}) AS is_valid"
    return with_failure_flags(df, table.gate_rules).selectExpr(
        *map(quote, df.columns), is_valid_expr
    )


def valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows, unchanged."""
    return with_validity(df, table).filter("is_valid").drop("is_valid")


def with_failed_rules(df: DataFrame, table: Table) -> DataFrame:
    """Add ``failed_rules``: the numbers of the failed gate rules in ascending order, empty for a valid row."""
    rules = sorted(table.gate_rules, key=lambda rule: rule.number)
    failed_rules_expr = labels_where(
        {rule.number: flag_name(rule) for rule in rules}, "INT"
    )
    return with_failure_flags(df, rules).selectExpr(
        *map(quote, df.columns), f"{failed_rules_expr} AS failed_rules"
    )


def invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the invalid rows with a ``failed_rules`` column appended."""
    # Filter first to avoid building an empty array for each of the many valid rows.
    return with_failed_rules(
        with_validity(df, table).filter("NOT is_valid").drop("is_valid"), table
    )

"""Safe repairs for quarantined rows. A repair is kept only if it makes an invalid value pass validation."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from siftwell.functions.parsing import strip_ends
from siftwell.functions.sql import labels_where, quote
from siftwell.model import Table
from siftwell.operators.row_rules import (
    flag_name,
    with_failed_rules,
    with_failure_flags,
)


def without_dollars(text: str) -> str:
    """Build an expression that strips leading and trailing dollar signs."""
    return strip_ends(text, "$")


def with_iso_date(text: str) -> str:
    """Build an expression that rewrites a leading YYYY/MM/DD or MM/DD/YYYY, or a standalone YYYYMMDD, as YYYY-MM-DD."""
    replacements = {
        r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})": "$1-$2-$3",
        r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})": "$3-$1-$2",
        r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    }
    for pattern, replacement in replacements.items():
        text = f"regexp_replace({text}, r'{pattern}', '{replacement}')"
    return text


def repair_rows(
    df: DataFrame, table: Table, repairs: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Attempt to repair each column's invalid values, adding ``repaired_columns`` and the remaining ``failed_rules``."""
    columns = [column for column in table.columns if column in repairs]
    rules = [rule for rule in table.gate_rules if rule.column in repairs]
    is_invalid = {
        c: f"({' OR '.join(flag_name(rule) for rule in rules if rule.column == c) or 'false'})"
        for c in columns
    }
    backup_columns = {column: quote(f"_failing_{column}") for column in columns}

    def build_projection(overrides: Mapping[str, str]) -> list[str]:
        return [
            f"{overrides.get(column, quote(column))} AS {quote(column)}"
            for column in df.columns
        ]

    # Back up and repair each invalid value, then revalidate and restore the original if it still fails.
    attempted_df = with_failure_flags(df, rules).selectExpr(
        *build_projection(
            {
                c: f"if({is_invalid[c]}, {repairs[c](quote(c))}, {quote(c)})"
                for c in columns
            }
        ),
        *[
            f"if({is_invalid[c]}, {quote(c)}, NULL) AS {backup_columns[c]}"
            for c in columns
        ],
    )
    is_repaired = {
        column: f"{backup_columns[column]} IS NOT NULL AND NOT {is_invalid[column]}"
        for column in columns
    }
    repaired_df = with_failure_flags(attempted_df, rules).selectExpr(
        *build_projection(
            {
                c: f"if({is_invalid[c]}, {backup_columns[c]}, {quote(c)})"
                for c in columns
            }
        ),
        f"{labels_where(is_repaired)} AS repaired_columns",
    )
    return with_failed_rules(repaired_df, table)

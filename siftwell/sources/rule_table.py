"""Load rules from a configuration table maintained by a data steward."""

from pyspark.sql import DataFrame, Row

from siftwell.model import Suite
from siftwell.rules import (
    ForeignKey,
    Fresh,
    InDomain,
    NullShare,
    Positive,
    Required,
    Rule,
    Time,
    Unique,
)

RULE_TABLE = "check_rules"
RULE_SCHEMA = (
    "rule_id bigint, table_name string, column_name string, kind string, threshold double, "
    "allowed_values array<string>, parent_table string, parent_column string, enabled boolean"
)


def load_rules(rule_table: DataFrame, suite: Suite) -> list[Rule]:
    """Return the enabled, valid rules. The table is configuration (one row per rule), so it is safe to collect."""
    known_columns = {
        (table.name, column) for table in suite.tables for column in table.columns
    }
    rules = (
        _to_rule(row, known_columns) for row in rule_table.filter("enabled").collect()
    )
    return [rule for rule in rules if rule is not None]


def _to_rule(row: Row, known_columns: set[tuple[str, str]]) -> Rule | None:
    """Convert a row to a rule. Return None for an unknown kind, table or column, or a null required parameter."""
    if (row.table_name, row.column_name) not in known_columns:
        return None
    base_args = (row.rule_id, row.table_name, row.column_name)
    match row.kind:
        case "not_null":
            return Required(*base_args)
        case "unique":
            return Unique(*base_args)
        case "positive_number":
            return Positive(*base_args)
        case "timestamp":
            return Time(*base_args)
        case "null_rate" if row.threshold is not None:
            return NullShare(*base_args, row.threshold)
        case "freshness" if row.threshold is not None:
            return Fresh(*base_args, row.threshold)
        case "in_domain" if row.allowed_values is not None:
            return InDomain(*base_args, tuple(row.allowed_values))
        case "foreign_key" if (row.parent_table, row.parent_column) in known_columns:
            return ForeignKey(*base_args, row.parent_table, row.parent_column)
    return None

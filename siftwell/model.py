"""Table definitions: columns, types and data quality rules."""

from dataclasses import dataclass, replace

from siftwell.functions.parsing import TIME_TYPES, parse_as, strip_ends
from siftwell.functions.sql import quote
from siftwell.rules import ForeignKey, Fresh, Positive, RowRule, Rule, Time

# Metadata columns on every raw table. Together they define the load order, and _seq is unique.
LOAD_ORDER = ("_loaded_at", "_seq")


@dataclass(frozen=True)
class Field:
    """A source column, ingested as a string and cast to ``type`` during curation.

    ``strip`` lists the characters to trim from both ends before the cast. ``formats`` lists any non-ISO time patterns.
    """

    name: str
    type: str = "string"
    strip: str = ""
    formats: tuple[str, ...] = ()

    @property
    def parsed(self) -> str:
        """The SQL expression that parses the raw string into the curated type."""
        return parse_as(
            strip_ends(quote(self.name), self.strip), self.type, self.formats
        )


@dataclass(frozen=True)
class Table:
    """A source table. Its first field is the business key."""

    name: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        for rule in self.rules:
            if rule.table != self.name or not set(rule.columns) <= set(self.columns):
                raise ValueError(
                    f"rule {rule.number} is not about a column of {self.name}"
                )
            if (
                isinstance(rule, Positive | Time | Fresh)
                and self[rule.column].type != "string"
            ):
                field = self[rule.column]
                # The parsing options must match, or a value could pass the rule and still be cast to null.
                if (
                    getattr(rule, "strip", ""),
                    tuple(getattr(rule, "formats", ())),
                ) != (field.strip, field.formats):
                    raise ValueError(
                        f"rule {rule.number} must have the same strip and formats as {field.name}"
                    )

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def curated_name(self) -> str:
        return f"curated_{self.name}"

    @property
    def valid_name(self) -> str:
        return f"valid_{self.name}"

    @property
    def quarantine_name(self) -> str:
        return f"quarantined_{self.name}"

    @property
    def waiting_name(self) -> str:
        return f"waiting_{self.name}"

    @property
    def raw_schema(self) -> str:
        string_columns = ", ".join(f"{quote(column)} string" for column in self.columns)
        return f"_seq bigint, {string_columns}, _loaded_at timestamp_ntz"

    @property
    def curated_schema(self) -> str:
        return ", ".join(f"{quote(field.name)} {field.type}" for field in self.fields)

    @property
    def row_rules(self) -> list[RowRule]:
        return [rule for rule in self.rules if isinstance(rule, RowRule)]

    @property
    def gate_rules(self) -> list[RowRule]:
        """The rules whose failure makes a row invalid."""
        return [rule for rule in self.row_rules if rule.invalidates]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    @property
    def own_rules(self) -> list[Rule]:
        """The rules that do not depend on another table or on the evaluation time."""
        return [rule for rule in self.rules if not isinstance(rule, ForeignKey | Fresh)]

    def parsed_when_valid(self, field: Field) -> str:
        """Return an equivalent of ``field.parsed`` that is about twice as fast but only safe for valid rows.

        Strings already validated by a rule need no format check: Spark's cast returns either the correct value or null.
        """
        rules = [rule for rule in self.gate_rules if rule.column == field.name]
        if field.type in TIME_TYPES:
            is_validated = not field.formats and any(
                isinstance(rule, Time) for rule in rules
            )
        else:
            is_validated = any(
                isinstance(rule, Positive) and rule.strip == field.strip
                for rule in rules
            )
        stripped = strip_ends(quote(field.name), field.strip)
        return (
            f"coalesce(try_cast({stripped} AS {field.type}), {field.parsed})"
            if is_validated
            else field.parsed
        )

    def with_rules(self, *rules: Rule) -> "Table":
        """Return a copy with the given rules appended."""
        return replace(self, rules=(*self.rules, *rules))


@dataclass(frozen=True)
class VolumeWatch:
    """The time column that each run uses to record daily row counts and check them for outliers."""

    table: str
    column: str
    metric_name: str


@dataclass(frozen=True)
class Suite:
    """A group of tables processed together, with their CSV delimiter. Parents must be listed before children."""

    tables: tuple[Table, ...]
    volume: VolumeWatch
    delimiter: str = ","

    def __post_init__(self) -> None:
        rule_numbers = [rule.number for rule in self.rules]
        if len(set(rule_numbers)) < len(rule_numbers):
            raise ValueError("rule numbers must be unique within a suite")
        seen_tables = set()
        for table in self.tables:
            for foreign_key in table.foreign_keys:
                if foreign_key.parent not in seen_tables:
                    raise ValueError(
                        f"parent table {foreign_key.parent} must be listed before {table.name}"
                    )
            seen_tables.add(table.name)

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    @property
    def rules(self) -> list[Rule]:
        """The rules evaluated against the raw tables, sorted by rule number."""
        return sorted(
            (rule for table in self.tables for rule in table.rules),
            key=lambda rule: rule.number,
        )

    @property
    def curated_rules(self) -> list[Rule]:
        """The rules that are checked again after curation."""
        return [rule for rule in self.rules if isinstance(rule, ForeignKey | Fresh)]

    def with_rules(self, *rules: Rule) -> "Suite":
        """Return a copy with each given rule added to its table."""
        tables = {table.name: table for table in self.tables}
        for rule in rules:
            tables[rule.table] = tables[rule.table].with_rules(rule)
        return replace(self, tables=tuple(tables.values()))

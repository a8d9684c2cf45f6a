"""Data quality rule types. Rules are declarative; ``operators.checks`` evaluates them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from siftwell.functions.parsing import as_time, is_positive_number, strip_ends
from siftwell.functions.sql import literal, quote

# Data quality dimensions, in report order.
DIMENSIONS = ("completeness", "uniqueness", "validity", "consistency", "timeliness")
# A failed check with one of these severities fails the whole run.
BLOCKING_SEVERITIES = ("critical", "high")
# The severity stored for a check that passed.
PASSED_SEVERITY = "warning"


def _as_tuple(columns: str | tuple[str, ...]) -> tuple[str, ...]:
    return (columns,) if isinstance(columns, str) else tuple(columns)


@dataclass(frozen=True)
class Rule:
    """Base class for a numbered rule on a column. ``Unique`` and ``ForeignKey`` also accept a tuple of columns.

    Each subclass sets the ``check_name``, ``dimension`` and ``severity`` stored with its results.
    """

    number: int
    table: str
    column: str | tuple[str, ...]

    dimension = "validity"
    severity = "medium"
    threshold = 0.0

    @property
    def columns(self) -> tuple[str, ...]:
        return _as_tuple(self.column)

    @property
    def message(self) -> str:
        """The result message template. Placeholders are ``<failed>``, ``<total>``, ``<percent>`` and ``<days>``."""
        return f"<failed>/<total> rows failed {self.check_name}"


@dataclass(frozen=True)
class RowRule(Rule):
    """Base class for rules evaluated on each row independently. Nulls fail only the completeness rules."""

    invalidates = True

    def failure(self, data_type: str) -> str:
        """Return a SQL predicate that is true for failing rows and never evaluates to null."""
        raise NotImplementedError


@dataclass(frozen=True)
class Required(RowRule):
    """The column must not contain nulls."""

    check_name = "not_nullable"
    dimension = "completeness"
    severity = "high"

    def failure(self, data_type: str) -> str:
        return f"{quote(self.column)} IS NULL"


@dataclass(frozen=True)
class NullShare(RowRule):
    """The column's null rate must not exceed ``threshold``. Rows with nulls remain valid."""

    threshold: float

    check_name = "null_rate"
    dimension = "completeness"
    severity = "high"
    invalidates = False

    def failure(self, data_type: str) -> str:
        return f"{quote(self.column)} IS NULL"

    @property
    def message(self) -> str:
        return (
            f"<failed>/<total> null (<percent>%), threshold {100 * self.threshold:g}%"
        )


@dataclass(frozen=True)
class InDomain(RowRule):
    """The value must exactly match one of ``values``."""

    values: tuple[object, ...]

    @property
    def check_name(self) -> str:
        return f"validity_{self.column}_isin"

    def failure(self, data_type: str) -> str:
        column = quote(self.column)
        allowed = ", ".join(
            literal(value) for value in self.values if value is not None
        )
        return f"{column} IS NOT NULL" + (
            f" AND {column} NOT IN ({allowed})" if allowed else ""
        )


@dataclass(frozen=True)
class Positive(RowRule):
    """Strings must parse as a positive number after trimming ``strip``; numeric values must be finite and positive."""

    strip: str = ""
    check_name: str = "validity_numeric_castable"

    def failure(self, data_type: str) -> str:
        column = quote(self.column)
        if data_type == "string":
            is_positive = is_positive_number(strip_ends(column, self.strip))
        else:
            is_positive = f"({column} > 0 AND {column} < {literal(float('inf'))})"
        return f"{column} IS NOT NULL AND NOT {is_positive}"


@dataclass(frozen=True)
class Time(RowRule):
    """The value must be an ISO date or timestamp, or match one of the Spark datetime patterns in ``formats``."""

    formats: tuple[str, ...] = ()
    check_name: str = "validity_timestamp_castable"

    def failure(self, data_type: str) -> str:
        column = quote(self.column)
        return f"{column} IS NOT NULL AND {as_time(column, data_type, self.formats)} IS NULL"


@dataclass(frozen=True)
class Custom(RowRule):
    """Every non-null value must satisfy ``predicate``, a Column-to-Column function or a pandas UDF."""

    check_name: str
    predicate: Callable[[Column], Column]


@dataclass(frozen=True)
class Unique(Rule):
    """Keys must be unique. All rows sharing a duplicate key fail; keys containing a null are ignored."""

    check_name = "field_uniqueness"
    dimension = "uniqueness"
    severity = "critical"


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Every key must exist in the parent table. Keys containing a null are ignored."""

    parent: str
    parent_column: str | tuple[str, ...]

    check_name = "referential_integrity"
    dimension = "consistency"
    severity = "high"

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return _as_tuple(self.parent_column)

    @property
    def message(self) -> str:
        return f"<failed> {','.join(self.columns)} values missing from {self.parent}.{','.join(self.parent_columns)}"


@dataclass(frozen=True)
class Fresh(Rule):
    """The latest timestamp must be at most ``threshold`` days old. If it is stale or missing, all rows fail."""

    threshold: float
    row_noun: str = "row"
    formats: tuple[str, ...] = ()

    check_name = "max_staleness_days"
    dimension = "timeliness"
    severity = "high"

    @property
    def message(self) -> str:
        return f"latest {self.row_noun} <days>d old, threshold {self.threshold:g}d"

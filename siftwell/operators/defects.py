"""Inject known, labelled defects into clean data to test that a rule set detects them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from siftwell.functions.numbers import deterministic_random
from siftwell.functions.parsing import as_text, parse_time
from siftwell.functions.sql import labels_where, literal, quote
from siftwell.model import Table


@dataclass(frozen=True)
class Defect:
    """A defect that applies column ``changes`` to a row and adds ``extra_copies`` of it, with probability ``rate``."""

    name: str
    rate: float
    changes: Mapping[str, str] = field(default_factory=dict)
    extra_copies: int = 0


def generate_unused_key(parent_df: DataFrame, column: str) -> str:
    """Return a key that sorts after every existing parent key and therefore matches none."""
    return parent_df.selectExpr(
        f"coalesce(max({quote(column)}), '') || '-missing'"
    ).first()[0]


def orphan_key(name: str, rate: float, column: str, key: str) -> Defect:
    """Create a defect that points a foreign key at a nonexistent parent."""
    return Defect(name, rate, {column: literal(key)})


def null_values(name: str, rate: float, *columns: str) -> Defect:
    """Create a defect that sets all the given columns to null in the same row."""
    return Defect(name, rate, dict.fromkeys(columns, "NULL"))


def duplicate_row(rate: float) -> Defect:
    """Create a defect that adds one duplicate of a row."""
    return Defect("duplicate", rate, extra_copies=1)


def dollar_prefix(rate: float, column: str) -> Defect:
    """Create a defect that prefixes a numeric value with a dollar sign."""
    return Defect("dollar_prefix", rate, {column: f"'$' || {quote(column)}"})


def shift_timestamps_back(column: str, days: int, rate: float = 1.0) -> Defect:
    """Create a defect that shifts timestamps back by ``days``. Applied to all rows, it makes the table stale."""
    shifted_expr = f"({parse_time(quote(column))} - INTERVAL {days} DAYS)"
    return Defect(
        "shifted_back", rate, {column: as_text(shifted_expr, "timestamp_ntz")}
    )


def one_day_spike(rate: float, column: str, day: date) -> Defect:
    """Create a volume spike defect that sets a timestamp's date to ``day``, preserving the time of day."""
    return Defect(
        "spike", rate, {column: f"'{day.isoformat()}' || substr({quote(column)}, 11)"}
    )


def inject(
    text_df: DataFrame, table: Table, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Apply defects to string-typed rows, independently and in order, adding ``copies`` and sorted ``defects`` labels.

    Row selection is deterministic: it depends only on the seed, the defect name and the row's original business key.
    """
    conditions = {
        defect.name: f"{deterministic_random('_identity', seed, defect.name)} < {defect.rate}"
        for defect in defects
    }
    if len(conditions) < len(defects):
        raise ValueError("each defect needs its own name")
    df = text_df.selectExpr("*", f"{quote(table.key)} AS _identity")
    for defect in defects:
        if defect.changes:
            replacements = {
                c: f"if({conditions[defect.name]}, {expr}, {quote(c)}) AS {quote(c)}"
                for c, expr in defect.changes.items()
            }
            df = df.selectExpr(
                "_identity",
                *[replacements.get(column, quote(column)) for column in table.columns],
            )
    copies_expr = " + ".join(
        [
            "1",
            *[
                f"if({conditions[d.name]}, {d.extra_copies}, 0)"
                for d in defects
                if d.extra_copies
            ],
        ]
    )
    labels_expr = labels_where(dict(sorted(conditions.items())))
    return df.selectExpr(
        *map(quote, table.columns),
        f"{copies_expr} AS copies",
        f"{labels_expr} AS defects",
    )


def explode_copies(injected_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy_no``."""
    return injected_df.selectExpr("*", "explode(sequence(1, copies)) AS copy_no")


def to_raw_table(
    injected_df: DataFrame, table: Table, loaded_at: datetime
) -> DataFrame:
    """Expand the duplicates in ``inject`` output and convert it to the raw table schema."""
    return explode_copies(injected_df).selectExpr(
        "monotonically_increasing_id() AS _seq",
        *map(quote, table.columns),
        f"{literal(loaded_at)} AS _loaded_at",
    )

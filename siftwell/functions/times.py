"""Arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from siftwell.functions.sql import literal

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def interval_to_units(interval: str, unit_seconds: int) -> str:
    """Convert a day-time interval to a double, in units of ``unit_seconds``."""
    return f"(CAST(CAST({interval} AS DECIMAL(20, 6)) * 1000000 AS BIGINT) / {unit_seconds}e6)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Compute the index of the fixed-width bucket containing the timestamp. Buckets are aligned to midnight."""
    return f"(CAST({timestamp} - {_ORIGIN} AS BIGINT) DIV {bucket_seconds})"


def age_seconds(timestamp: str, as_of: str) -> str:
    """Compute the exact seconds from a timestamp (truncated to seconds) to ``as_of``; negative if in the future."""
    return (
        f"(CAST({as_of} - {_ORIGIN} AS DECIMAL(20, 6)) - {time_bucket(timestamp, 1)})"
    )


def spans(timestamp: str, cutoffs: Sequence[datetime]) -> list[str]:
    """Build predicates that split the whole timeline into [start, end) ranges at the ascending cutoffs, in order."""
    before_cutoffs = [
        "false",
        *[f"{timestamp} < {literal(cutoff)}" for cutoff in cutoffs],
        "true",
    ]
    return [
        f"{before_end} AND NOT {before_start}"
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the timestamp."""
    return f"date_sub(CAST({timestamp} AS DATE), weekday(CAST({timestamp} AS DATE)))"

"""Strict parsers for raw strings. Checks and casts share them, so any value that passes validation can be cast.

Spark's built-in casts are too lenient (``1d``, ``NaN``, a bare ``2026``), so each is guarded by a regex. The guard
also filters out most invalid values before ``try_cast``, which incurs the cost of an exception on every failure.
"""

from collections.abc import Sequence

from siftwell.functions.sql import literal

_PADDING = r"[ \t\r\n]*+"
_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?+[0-9]++"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+"
_MINUTE = r"[ T][0-9]{2}:[0-9]{2}"
_SECOND = r":[0-9]{2}(?:\.[0-9]++)?+"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

TIME_TYPES = ("date", "timestamp_ntz")
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"\A{_PADDING}{pattern}{_PADDING}\z")


def strip_ends(text: str, characters: str) -> str:
    """Trim the given characters from both ends of a string."""
    return f"btrim({text}, {literal(characters)})" if characters else text


def parse_number(text: str) -> str:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double. Other input yields null."""
    return f"CASE WHEN {text} RLIKE {_full_match_pattern(f'{_MANTISSA}(?:{_EXPONENT})?+')} THEN CAST({text} AS DOUBLE) END"


def is_positive_number(text: str) -> str:
    """Check whether a non-null string is a positive number. A regex fast path skips the cast for the common format."""
    return rf"({text} RLIKE r'\A[1-9][0-9]*+\.?+[0-9]*+\z' OR coalesce({parse_number(text)} > 0, false))"


def parse_decimal(text: str, decimal_type: str) -> str:
    """Parse a decimal, rounding half away from zero to the type's scale. Invalid input or overflow yields null."""
    # Handle extreme exponents as doubles: rescaling 1e-999999999 exactly would never finish.
    magnitude = f"abs(CAST({text} AS DOUBLE))"
    return f"""CASE
        WHEN {text} RLIKE {_full_match_pattern(_MANTISSA)} THEN try_cast({text} AS {decimal_type})
        WHEN {text} RLIKE {_full_match_pattern(_MANTISSA + _EXPONENT)} THEN CASE
            WHEN {magnitude} < 1e-40 THEN CAST(0 AS {decimal_type})
            WHEN {magnitude} < 1e40 THEN try_cast({text} AS {decimal_type}) END
        END"""


def parse_time(text: str, formats: Sequence[str] = ()) -> str:
    """Parse a timestamp in ISO format (full date required) or one of ``formats``. Time zone offsets are ignored."""
    zoned_regex = _full_match_pattern(f"({_DAY}{_MINUTE}{_SECOND}){_ZONE}")
    iso_expr = f"""try_cast(CASE
        WHEN {text} RLIKE {_full_match_pattern(f"{_DAY}(?:{_MINUTE}(?:{_SECOND})?+)?+")} THEN {text}
        WHEN {text} RLIKE {zoned_regex} THEN regexp_extract({text}, {zoned_regex}, 1)
        END AS TIMESTAMP_NTZ)"""
    # Parse custom formats as UTC so that DST gaps in the session time zone cannot shift the result.
    utc_timestamps = [
        f"try_to_timestamp({text} || ' Z', {literal(pattern + ' X')})"
        for pattern in formats
    ]
    fallbacks = [
        f"TIMESTAMP_NTZ'1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({ts})"
        for ts in utc_timestamps
    ]
    return f"coalesce({', '.join([iso_expr, *fallbacks])})" if fallbacks else iso_expr


def as_time(column: str, data_type: str, formats: Sequence[str] = ()) -> str:
    """Convert a string, date or timestamp column to ``TIMESTAMP_NTZ``."""
    return (
        parse_time(column, formats)
        if data_type == "string"
        else f"CAST({column} AS TIMESTAMP_NTZ)"
    )


def parse_as(text: str, data_type: str, formats: Sequence[str] = ()) -> str:
    """Parse a string as the given type. Invalid or out-of-range input yields null."""
    if data_type == "string":
        return text
    if data_type in TIME_TYPES:
        return f"CAST({parse_time(text, formats)} AS {data_type})"
    if data_type == "double":
        return parse_number(text)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    if data_type in _INTEGER_DIGITS:
        return f"try_cast({parse_decimal(text, f'decimal({_INTEGER_DIGITS[data_type]},0)')} AS {data_type})"
    raise ValueError(f"text cannot be read as {data_type}")


def as_text(column: str, data_type: str) -> str:
    """Format a typed value as a string that round-trips through ``parse_as``. Fractional seconds use six digits."""
    text = f"CAST({column} AS STRING)"
    return (
        f"if(length({text}) > 19, rpad({text}, 26, '0'), {text})"
        if data_type == "timestamp_ntz"
        else text
    )


def decimal_places(number_text: str) -> str:
    """Compute the minimum scale that represents a number exactly: 1 for ``2.50``, -2 for ``1e2``, 0 for zero."""
    digits = f"regexp_replace({number_text}, '[eE].*|[^0-9]', '')"
    fraction = f"regexp_extract({number_text}, '[.]([0-9]*)', 1)"
    exponent = f"CAST(nullif(regexp_extract({number_text}, '[eE]([+-]?[0-9]+)', 1), '') AS DOUBLE)"
    trimmed_length = f"length(trim(TRAILING '0' FROM {digits}))"
    trailing_zeros = f"(length({digits}) - {trimmed_length})"
    return f"if({trimmed_length} = 0, 0, length({fraction}) - {trailing_zeros} - coalesce({exponent}, 0))"

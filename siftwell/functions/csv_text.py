"""SQL expressions for splitting CSV text into records and fields.

Records end with LF or CRLF. A field that starts with a double quote can contain delimiters and line breaks up to the
next unescaped (not doubled) quote. Quotes elsewhere are literal, so a stray quote cannot corrupt other records.
"""

import re

from siftwell.functions.sql import literal

_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_QUOTED_START = f'(?:{_QUOTED_TEXT}"?+)?+'


def record_pattern(delimiter: str) -> str:
    """Build a regex literal that matches each record and skips empty lines, with a fast path for quote-free lines."""
    escaped_sep = re.escape(delimiter)
    field_regex = rf"{_QUOTED_START}(?:[^{escaped_sep}\r\n]++|\r(?!\n))*+"
    line_end = r"\r?\n|\z"
    return literal(
        rf'[^"\r\n]++(?={line_end})|(?!{line_end}){field_regex}(?:{escaped_sep}{field_regex})*+'
    )


def split_fields(record: str, delimiter: str) -> str:
    """Split a record into fields and unquote them. Most records contain no quotes and use a plain ``split``."""
    escaped_sep = re.escape(delimiter)
    field_regex = literal(f"{escaped_sep}({_QUOTED_START}[^{escaped_sep}]*+)")
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields = f"transform(regexp_extract_all({literal(delimiter)} || {record}, {field_regex}, 1), field -> {unquoted})"
    return f"""if(contains({record}, '"'), {fields}, split({record}, {literal(escaped_sep)}))"""


def has_unclosed_quote(
    text: str, delimiter: str, starts_in_quotes: bool = False
) -> str:
    """Check whether a record or line ends inside a quoted field, given whether it starts inside one."""
    escaped_sep = re.escape(delimiter)
    field_regex = f'(?:{_QUOTED_TEXT}"|(?!"))[^{escaped_sep}]*+'
    complete_record_regex = literal(
        rf"\A{field_regex}(?:{escaped_sep}{field_regex})*+\z"
    )
    text_to_match = f"""concat('"', {text})""" if starts_in_quotes else text
    return f"""if(contains({text}, '"'), NOT {text_to_match} RLIKE {complete_record_regex}, {starts_in_quotes})"""

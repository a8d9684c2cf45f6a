"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftwell.queries import (
    checks,
    curation,
    diagnostics,
    files,
    monitoring,
    profiles,
    reports,
    runs,
    streams,
    suggestions,
    typed_tables,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    checks,
    curation,
    runs,
    reports,
    diagnostics,
    monitoring,
    profiles,
    suggestions,
    typed_tables,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def with_settings(name: str, settings: Mapping[str, str], clock: datetime) -> Query:
    """Bind the reference time and settings to a query, parsing each setting as the type of its default value."""
    defaults = QUERIES[name].__kwdefaults__ or {}
    if unknown := sorted(set(settings) - set(defaults)):
        raise ValueError(
            f"{name} has no setting {', '.join(unknown)}; it has: {', '.join(defaults) or 'none'}"
        )
    clock_kwargs = {key: clock for key in defaults if key.endswith("clock")}
    return partial(
        QUERIES[name],
        **clock_kwargs
        | {key: _parse_setting(defaults[key], text) for key, text in settings.items()},
    )


def _parse_setting(default: object, text: str) -> object:
    match default:
        case None:
            return text
        case bool():
            return text.lower() in ("true", "yes", "1")
        case date():
            return type(default).fromisoformat(text)
        case tuple():
            return tuple(_parse_setting(default[0], part) for part in text.split(","))
    return type(default)(text)

"""Validate, curate and monitor tables of any size on Apache Spark."""

from siftwell.model import Field, Suite, Table, VolumeWatch
from siftwell.operators.checks import validate
from siftwell.operators.curation import Curation
from siftwell.rules import (
    Custom,
    ForeignKey,
    Fresh,
    InDomain,
    NullShare,
    Positive,
    Required,
    Time,
    Unique,
)
from siftwell.sources.warehouse import Warehouse

__all__ = [
    "Curation",
    "Custom",
    "Field",
    "ForeignKey",
    "Fresh",
    "InDomain",
    "NullShare",
    "Positive",
    "Required",
    "Suite",
    "Table",
    "Time",
    "Unique",
    "VolumeWatch",
    "Warehouse",
    "validate",
]

"""Strict parsing of delivered text fields against their declared types.

A field parses when, after trimming spaces, it is empty (read as NULL) or
matches its type's form exactly. ``try_cast`` alone is too lenient (it accepts
``2025-7-1`` or a date with a time part), so each type is first checked
against a pattern and then cast, which rejects impossible calendar dates and
64-bit overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_PATTERNS = {
    "bigint": BIGINT_PATTERN,
    "double": DOUBLE_PATTERN,
    "date": DATE_PATTERN,
    "timestamp": TIMESTAMP_PATTERN,
}


def trimmed(raw: Column) -> Column:
    return F.trim(raw)


def is_empty(raw: Column) -> Column:
    """NULL or nothing but spaces."""
    return raw.isNull() | (F.trim(raw) == "")


def parse_value(raw: Column, type_name: str) -> Column:
    """Typed value of a text field, NULL when empty or unparseable."""
    if type_name == "string":
        # Text fields are kept exactly as delivered; only an empty field is NULL.
        return F.when(raw != "", raw)
    t = F.trim(raw)
    ok = t.rlike(_PATTERNS[type_name])
    return F.when(ok, t.try_cast(type_name))


def parses(raw: Column, type_name: str) -> Column:
    """True when the field is empty or parses as its declared type (never NULL)."""
    if type_name == "string":
        return F.lit(True)
    return is_empty(raw) | parse_value(raw, type_name).isNotNull()

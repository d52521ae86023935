"""Strict parsing of the fields of a text line.

Spark's built-in casts accept padding, ``NaN``, ``1d`` and more. To avoid accepting malformed lines,
each field is validated against its expected format first, and invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, when

from trigauge.functions.general import is_finite

# Only these characters separate or pad fields. Other Unicode spaces are part of a field.
BLANK_CHARS = " \t\r"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing ``BLANK_CHARS`` from ``text``."""
    return btrim(text, lit(BLANK_CHARS))


def split_on_blanks(line: Column, limit: int = -1) -> Column:
    """Trim ``line`` and split on runs of ``BLANK_CHARS``. A blank line yields one empty field."""
    return split(strip(line), f"[{BLANK_CHARS}]+", limit)


def split_on_commas(line: Column) -> Column:
    """Split ``line`` on commas without trimming the fields. Quoting is not supported."""
    return split(line, ",")


def to_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; return null on invalid input or overflow."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def to_number(field: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double; return null if invalid."""
    value = field.try_cast("double")
    return when(field.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def to_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)

"""Strict parsers for date and numeric strings.

Spark's built-in casts are too permissive here: they accept ``12d``, ``0x1p4`` and ``2023-11``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, keeping matching linear on inputs with thousands of characters.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
INFINITY = float("inf")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null for other formats and invalid dates."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation to the nearest double, returning null for any other input."""
    return F.when(is_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Like ``parse_decimal``, but also accepts ``inf``, ``nan`` and surrounding whitespace."""
    return (
        F.when(
            is_full_match(text, rf"\s*+{_DECIMAL_PATTERN}\s*+"), text.try_cast("double")
        )
        .when(is_full_match(text, r"(?i)\s*+\+?inf(?:inity)?\s*+"), INFINITY)
        .when(is_full_match(text, r"(?i)\s*+-inf(?:inity)?\s*+"), -INFINITY)
        .when(is_full_match(text, r"(?i)\s*+[+-]?nan\s*+"), float("nan"))
    )


def is_present(value: Column) -> Column:
    """Check that a value is neither null nor NaN. The null check can be pushed down to Parquet scans."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < INFINITY


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))

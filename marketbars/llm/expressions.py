"""Helpers for operators built entirely from column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_each(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, value: F.concat_ws("", segment, value),
    )
    return F.array_join(parts, "")

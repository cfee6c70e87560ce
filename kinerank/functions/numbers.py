"""Numeric column helpers that always represent missing values as null.

In Spark, NaN propagates through averages, satisfies ``> 0`` and sorts above all other values, so
it would rank first. Every step that can produce NaN immediately converts it to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9
"""Tolerance for floating-point comparisons."""

DECIMALS = 9
"""Values that are equal to this many decimal places are treated as ties."""

# Stricter than Spark's cast, which also accepts "2d", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf))\s*+\z"


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number or infinity. Null input returns null."""
    return F.rlike(text, F.lit(_NUMBER_PATTERN))


def parse_number(text: Column | str) -> Column:
    """Parse the text as a double, returning null if it is not numeric."""
    return F.when(is_number(text), _to_column(text).try_cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round the value so that summation order does not affect sorting or ties."""
    return F.round(value, DECIMALS)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

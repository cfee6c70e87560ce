"""Cosine similarity (Tucker's congruence coefficient) and other operations on arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinerank.functions.numbers import is_finite


def all_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite."""
    return F.forall(vector, lambda element: element.isNotNull() & is_finite(element))


def dot(x: Column | str, y: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(F.zip_with(x, y, lambda a, b: a * b))


def squared_distance(x: Column | str, y: Column | str) -> Column:
    """Compute the squared Euclidean distance."""
    return _array_sum(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)))


def scale_by_max_abs(vector: Column | str) -> Column:
    """Divide the vector by its maximum absolute value to prevent overflow when squaring."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    divisors = F.array_repeat(
        F.when(max_abs > 0, max_abs).otherwise(1.0), F.array_size(vector)
    )
    return F.zip_with(vector, divisors, lambda element, divisor: element / divisor)


def cosine_similarity(x: Column | str, y: Column | str) -> Column:
    """Compute uncentred cosine similarity of vectors without nulls, or 0 if either norm is zero."""
    norm_product = F.sqrt(dot(x, x)) * F.sqrt(dot(y, y))
    return F.coalesce(F.try_divide(dot(x, y), norm_product), F.lit(0.0))


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)

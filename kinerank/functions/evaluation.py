"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(input_df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns in order, evaluating each Column or SQL expression once per row.

    Catalyst inlines an ordinary projection into the filters and lambdas that use it, which would
    re-parse a file for every predicate or re-sum a vector for every element. Generator output is
    not inlined, so each expression is wrapped in a single-row generator as an optimization barrier.
    """
    for name, column in columns.items():
        input_df = input_df.withColumn(name, F.explode(F.array(_to_column(column))))
    return input_df


def with_independent_columns(input_df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns like ``with_computed_columns``, but in a single step.

    The expressions must not reference any of the columns being added or replaced.
    """
    expressions = (_to_column(column).alias(name) for name, column in columns.items())
    return input_df.drop(*columns).select(
        "*", F.inline(F.array(F.struct(*expressions)))
    )


def _to_column(column: Column | str) -> Column:
    return F.expr(column) if isinstance(column, str) else column

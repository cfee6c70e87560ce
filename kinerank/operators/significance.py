"""Cohort-level significance tests for the effect of each setting on each attribute."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.numbers import round_for_comparison, finite
from kinerank.operators.ordering import (
    with_positions,
    with_running_min,
    with_running_sums,
)
from kinerank.operators.summary import explode_conditions
from kinerank.scratch import materialize

_TEST_KEYS = ("hand", "condition", "attribute")


def setting_effect_tests(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the improvements per hand, condition and known attribute.

    Zeros and infinities are excluded, and tied absolute values get their average rank. ``p_value``
    is two-sided and uses the normal approximation without continuity correction. ``q_value`` is the
    Benjamini-Hochberg adjusted p-value across all tests.
    """
    cells = F.inline(F.arrays_zip(catalog.name_array(), "gains")).alias(
        "attribute", "gain"
    )
    magnitude_counts = (
        explode_conditions(units, gains="improvements")
        .select("hand", "condition", cells)
        .withColumn("gain", round_for_comparison(finite("gain")))
        .filter("gain != 0")
        .groupBy(*_TEST_KEYS, F.abs("gain").alias("size"))
        .agg(F.count("*").alias("n_tied"), F.expr("count_if(gain > 0) AS n_positive"))
    )
    tests = (
        with_running_sums(
            materialize(magnitude_counts), _TEST_KEYS, ["size"], last_rank="n_tied"
        )
        .withColumn("rank", F.expr("last_rank - (n_tied - 1) / 2"))
        .groupBy(*_TEST_KEYS)
        .agg(
            F.sum("n_tied").alias("n_patients"),
            F.sum("n_positive").alias("n_improved"),
            F.expr("sum(rank * n_positive) AS rank_sum"),
            F.expr(
                "sum(rank * (2 * n_positive - n_tied)) / sqrt(sum(rank * rank * n_tied)) AS z"
            ),
        )
    )
    return with_q_values(
        materialize(tests.withColumn("p_value", _two_sided_p_value("z")))
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the minimum false discovery rate at which each ``p_value`` is significant."""
    bounds = with_positions(tests, [], "p_value", *tests.columns).withColumns(
        {
            "bound": F.expr("p_value * n_values / (position + 1)"),
            "from_last": -F.col("position"),
        }
    )
    adjusted = with_running_min(bounds, [], ["from_last"], q_value="bound")
    return adjusted.select(*tests.columns, "q_value")


def _two_sided_p_value(z_col: str) -> Column:
    @F.arrow_udf("double")
    def compute_p_values(z_scores: pa.Array) -> pa.Array:
        p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores.to_pylist()]
        return pa.array(p_values, pa.float64())

    return compute_p_values(z_col)

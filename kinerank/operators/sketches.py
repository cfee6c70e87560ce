"""Approximate quantiles and distinct counts over all raw measurements, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.numbers import finite
from kinerank.functions.times import utc_date
from kinerank.keys import TRIAL_KEY
from kinerank.operators.measurements import label_settings

QUANTILE_PROBABILITIES = {
    "p05": 0.05,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "p95": 0.95,
}

QUANTILE_ACCURACY = 1000
"""Accuracy for ``percentile_approx``; the relative rank error is at most 1 / accuracy."""

SKETCH_PRECISION = 14
"""A theta sketch keeps the 2**14 smallest hashes: exact below that, a standard error of 0.8% above.

Unlike HyperLogLog, it gives the same estimate regardless of merge order.
"""


def estimate_reference_ranges(measurements: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate each known attribute's quantiles, by medication and stimulation state."""
    keys = ("attribute", "med_state", "dbs_state")
    probabilities = list(QUANTILE_PROBABILITIES.values())
    return (
        measurements.filter(catalog.is_known("attribute"))
        .withColumn("value", finite("value"))
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .filter("n_values > 0")
        .select(
            *keys,
            "n_values",
            *(
                F.get("estimates", i).alias(name)
                for i, name in enumerate(QUANTILE_PROBABILITIES)
            ),
        )
    )


def build_monthly_sketches(rows: DataFrame) -> DataFrame:
    """Build theta sketches of distinct patients and trials per condition and UTC arrival month."""
    trials = rows.groupBy(*TRIAL_KEY, utc_date("arrived_at").alias("day")).count()
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    return (
        label_settings(trials)
        .groupBy("condition", month.alias("month"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64("patient_id"), SKETCH_PRECISION).alias(
                "patients"
            ),
            F.theta_sketch_agg(F.xxhash64(*TRIAL_KEY), SKETCH_PRECISION).alias(
                "trials"
            ),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output into counts per month, year and ``ALL`` time."""

    def estimate_distinct_count(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_PRECISION))

    periods = F.expr("explode(array(month, substring_index(month, '-', 1), 'ALL'))")
    return (
        sketches.withColumn("period", periods)
        .groupBy("condition", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct_count("patients").alias("n_patients"),
            estimate_distinct_count("trials").alias("n_trials"),
        )
    )

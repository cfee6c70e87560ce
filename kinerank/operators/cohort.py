"""Cohort statistics for any per-patient metric.

The functions take *patient values*: one row per ``GROUP_KEYS`` and ``patient_id``, with a ``value``
that is finite or null. A group can be as large as the cohort, so all order statistics go through
``operators.ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.functions.numbers import EPSILON, round_for_comparison, finite
from kinerank.operators.ordering import (
    quantile,
    with_percentiles,
    with_positions,
    with_running_sums,
)
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

CHART_KEYS = ("metric_name", "hand")
GROUP_KEYS = (*CHART_KEYS, "attribute_name")

IQR_MULTIPLIER = 1.5
"""Tukey's fences lie this many interquartile ranges outside the quartiles."""

MAD_TO_SD = 1.4826
HUBER_LIMIT = 1.345
"""Huber threshold in standard deviations; gives 95% of the mean's efficiency on normal data."""


def average_by_patient(metrics: DataFrame) -> DataFrame:
    """Average each patient's finite ``metric_value`` rows, treating a null hand as ``Both``."""
    return (
        metrics.withColumn("hand", F.expr("coalesce(hand, 'Both')"))
        .groupBy(*GROUP_KEYS, "patient_id")
        .agg(F.avg(finite("metric_value")).alias("value"))
    )


def unpivot_metric(
    wide_df: DataFrame, metric_name: str, hand: str | None = None
) -> DataFrame:
    """Unpivot a wide table with ``patient_id`` and one column per attribute into patient values."""
    metrics = wide_df.unpivot(
        "patient_id", None, "attribute_name", "metric_value"
    ).withColumns(
        {"metric_name": F.lit(metric_name), "hand": F.lit(hand).cast("string")}
    )
    return average_by_patient(metrics)


def cohort_mean_sem(values: DataFrame) -> DataFrame:
    """Compute bar chart data: each attribute's mean, standard error and rank by descending mean.

    ``n_patients`` counts everyone in the chart, ``n_values`` those with a value for the attribute.
    """
    sizes = values.groupBy(*CHART_KEYS).agg(
        F.count_distinct("patient_id").alias("n_patients")
    )
    attribute_stats = values.groupBy(*GROUP_KEYS).agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.expr("try_divide(stddev_samp(value), sqrt(count(value))) AS sem"),
    )
    rank_window = Window.partitionBy(*CHART_KEYS).orderBy(
        round_for_comparison("mean_value").desc_nulls_last(), "attribute_name"
    )
    return attribute_stats.join(sizes, list(CHART_KEYS)).select(
        *GROUP_KEYS,
        "n_patients",
        "n_values",
        "mean_value",
        "sem",
        F.row_number().over(rank_window).cast("bigint").alias("bar_pos"),
    )


def with_fences(
    values: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    id_cols: Sequence[str] = ("patient_id",),
) -> DataFrame:
    """Add the group's exact quartiles and Tukey fences to each value, and ``side`` for outliers."""
    ordered = with_positions(
        values.filter("value IS NOT NULL"), keys, "value", *id_cols
    )
    quartiles = ordered.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        quantile("value", 0.25).alias("q1"),
        quantile("value", 0.5).alias("median"),
        quantile("value", 0.75).alias("q3"),
    )
    fences = quartiles.selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS fence_low",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS fence_high",
    )
    side = f"""CASE WHEN value < fence_low - {EPSILON} THEN 'low'
                    WHEN value > fence_high + {EPSILON} THEN 'high' END"""
    joined = skew_safe_join(
        ordered.select(*values.columns), materialize_as_parquet(fences), keys
    )
    return joined.withColumn("side", F.expr(side))


def reduce_to_box_plot_rows(df: DataFrame) -> DataFrame:
    """Reduce ``with_fences`` output to what a box plot needs: outliers and the inlier min/max."""
    outlier_id = F.expr("IF(side IS NULL, NULL, patient_id) AS patient_id")
    group_cols = [name for name in df.columns if name not in ("patient_id", "value")]
    extremes = F.expr("array_distinct(array(min(value), max(value))) AS value")
    return (
        df.groupBy(*group_cols, outlier_id)
        .agg(extremes)
        .withColumn("value", F.explode("value"))
    )


def cohort_distribution(df: DataFrame) -> DataFrame:
    """Compute box plot statistics from ``with_fences`` output. Whiskers span the inliers."""
    return df.groupBy(*GROUP_KEYS).agg(
        *(F.max(stat).alias(stat) for stat in ("n_values", "q1", "median", "q3")),
        F.expr("min(least(q1, IF(side IS NULL, value, NULL))) AS whisker_low"),
        F.expr("max(greatest(q3, IF(side IS NULL, value, NULL))) AS whisker_high"),
        F.count("side").alias("n_outliers"),
    )


def cohort_outliers(df: DataFrame) -> DataFrame:
    """Return the outlier patients in ``with_fences`` output, with the ``fence`` each exceeds."""
    return df.filter("side IS NOT NULL").selectExpr(
        *GROUP_KEYS,
        "patient_id",
        "value",
        "side",
        "IF(side = 'low', fence_low, fence_high) AS fence",
    )


def cohort_percentile_ranks(values: DataFrame) -> DataFrame:
    """Add each patient's ``percentile``: the share of lower values plus half the share of ties."""
    rounded = values.withColumn("level", round_for_comparison("value") + 0.0)
    return with_percentiles(rounded, GROUP_KEYS, "level", "patient_id").drop("level")


def robust_cohort_means(values: DataFrame) -> DataFrame:
    """Compute each group's median, ``spread`` (scaled median absolute deviation) and Huber mean."""
    with_medians = _with_median(values.filter("value IS NOT NULL"), "value", "median")
    deviations = with_medians.withColumn("deviation", F.expr("abs(value - median)"))
    with_spread = _with_median(deviations, "deviation", "mad").selectExpr(
        *GROUP_KEYS, "patient_id", "value", "median", f"{MAD_TO_SD} * mad AS spread"
    )
    return _huber_means(with_spread)


def _with_median(values: DataFrame, value_col: str, output_col: str) -> DataFrame:
    ordered = with_positions(values, GROUP_KEYS, value_col, "patient_id")
    medians = ordered.groupBy(*GROUP_KEYS).agg(
        quantile(value_col, 0.5).alias(output_col)
    )
    return skew_safe_join(ordered.drop("position", "n_values"), medians, GROUP_KEYS)


def _huber_means(values: DataFrame) -> DataFrame:
    """Solve for the Huber mean exactly, with one sort and no iteration.

    The sum of clipped residuals is a decreasing piecewise linear function ``height - slope * t``
    of the mean's offset t from the median. Its root lies within the clipping threshold (``reach``)
    of the median. In that range each value adds one breakpoint (``kink``): a lower value where it
    starts being clipped, a higher one where it stops. The root is on the segment after the last
    breakpoint at which the function is non-negative.
    """
    breakpoints = (
        values.withColumn("reach", HUBER_LIMIT * F.col("spread"))
        .withColumn(
            "gap", F.expr("greatest(-2 * reach, least(2 * reach, value - median))")
        )
        .selectExpr(
            *GROUP_KEYS,
            "patient_id",
            "median",
            "spread",
            "IF(gap > 0, reach, gap) AS first_height",
            "IF(gap > 0, gap - reach, gap + reach) AS kink",
            "IF(gap > 0, 1, -1) AS slope_step",
            "kink * slope_step AS height_step",
        )
    )
    segments = with_running_sums(
        breakpoints,
        GROUP_KEYS,
        ("kink", "patient_id"),
        rise="height_step",
        turn="slope_step",
    )
    first_segment = segments.groupBy(*GROUP_KEYS).agg(
        F.sum("first_height").alias("height"),
        F.expr("count_if(slope_step < 0) AS slope"),
    )
    root = """coalesce(
        max_by(try_divide(height + rise, slope + turn),
               IF(height + rise >= (slope + turn) * kink, struct(kink, patient_id), NULL)),
        max(try_divide(height, slope)))"""
    return (
        skew_safe_join(segments, first_segment, GROUP_KEYS)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("n_values"),
            F.max("median").alias("median"),
            F.max("spread").alias("spread"),
            F.expr(f"max(median) + {root} AS robust_mean"),
        )
    )

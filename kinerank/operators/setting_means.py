"""Compute trial means in long and wide format, and baseline values, for any data volume per hand.

These need no comparison between settings, so they are derived directly from the aggregates of
``operators.tallies``. Each row holds at most one setting's catalog attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.keys import CELL_KEY, SETTING_KEY, UNIT_KEY
from kinerank.operators.summary import order_conditions
from kinerank.operators.tallies import explode_by_attribute, means_from_aggregates


def compute_setting_means(aggregates: DataFrame) -> DataFrame:
    """Add ``means`` and drop settings whose means are all null."""
    has_mean = F.count(F.array_max("means")).over(Window.partitionBy(*SETTING_KEY)) > 0
    rows = aggregates.withColumn("means", means_from_aggregates()).withColumn(
        "has_mean", has_mean
    )
    return rows.filter("has_mean").drop("has_mean")


def trial_means(aggregates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``mean_value`` and ``n_values`` for each measured setting and recorded attribute."""
    cells = explode_by_attribute(compute_setting_means(aggregates), catalog, "counts")
    return cells.selectExpr(*CELL_KEY, "means[j] AS mean_value", "element AS n_values")


def wide_summary(aggregates: DataFrame, catalog: Catalog) -> DataFrame:
    """Pivot the means to one row per condition and one lowercase column per known attribute.

    ``n_other`` counts the condition's non-null means of unknown attributes.
    """
    known_means = catalog.for_each(
        lambda j: f"max(IF(other IS NULL, means[{j}], NULL))"
    )
    settings = (
        aggregates.withColumn("means", means_from_aggregates())
        .repartition(*UNIT_KEY)
        .groupBy(*SETTING_KEY)
        .agg(
            known_means.alias("means"),
            F.expr("count(IF(other IS NULL, NULL, means[0])) AS n_other"),
        )
        .filter("n_other > 0 OR array_max(means) IS NOT NULL")
    )
    return order_conditions(settings, *UNIT_KEY).select(
        *SETTING_KEY,
        F.col("condition_pos").alias("row_pos"),
        *(
            F.get("means", i).alias(name.lower())
            for i, name in enumerate(catalog.names)
        ),
        "n_other",
    )


def baseline_values(aggregates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return per-attribute baseline values for units with a mean under the ``baseline`` condition.

    Attributes recorded only under other conditions have a null ``baseline_value`` and an
    ``n_values`` of 0.
    """
    baseline_counts = catalog.for_each(lambda j: f"sum(counts[{j}] * int(is_baseline))")
    profiles = (
        compute_setting_means(aggregates)
        .withColumn("is_baseline", F.expr("condition <=> baseline"))
        .groupBy(*UNIT_KEY, "other")
        .agg(
            F.expr("first(IF(is_baseline, means, NULL), true) AS means"),
            baseline_counts.alias("counts"),
        )
        .withColumn("n_found", F.count("means").over(Window.partitionBy(*UNIT_KEY)))
    )
    return explode_by_attribute(
        profiles.filter("n_found > 0"), catalog, "counts"
    ).selectExpr(
        *UNIT_KEY, "attribute", "means[j] AS baseline_value", "element AS n_values"
    )

"""Response profiles: each hand's standardised improvements under its best setting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog, complex_literal
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import EPSILON, clip
from kinerank.functions.vectors import all_finite
from kinerank.keys import SETTING_KEY, UNIT_KEY
from kinerank.operators.summary import explode_conditions
from kinerank.scratch import materialize

Z_LIMIT = 4.0
"""Z-scores are clipped to this magnitude so that a single outlier cannot dominate a profile."""


def improvement_vectors(
    units: DataFrame, catalog: Catalog, predicate: Column | str
) -> DataFrame:
    """Return the matching candidates with finite ``improvements`` in every known attribute.

    ``predicate`` can reference a candidate's ``condition``, ``score`` and ``is_best``.
    """
    return (
        explode_conditions(units, "ranking", gains="improvements", score="scores")
        .withColumn("is_best", F.expr("row <=> get(ranking, 0)"))
        .filter(predicate)
        .select(*SETTING_KEY, catalog.known_part("gains").alias("improvements"))
        .filter(all_finite("improvements"))
    )


def response_profiles(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``improvements`` and ``z_scores`` for each unit whose best setting has complete data.

    Each attribute is standardised over all profiles of both hands.
    """
    profiles = materialize(
        improvement_vectors(units, catalog, "is_best AND score IS NOT NULL")
    )
    stats_template = (
        "struct(avg(improvements[{0}]) AS mean, stddev(improvements[{0}]) AS sd)"
    )
    [attribute_stats] = profiles.agg(catalog.for_each(stats_template.format)).first()

    def standardize(improvement: Column, stats: Column) -> Column:
        z_score = clip((improvement - stats["mean"]) / stats["sd"], Z_LIMIT)
        return F.when(stats["sd"] > EPSILON, z_score).otherwise(0.0)

    stats_literal = complex_literal(
        [row.asDict() for row in attribute_stats],
        "array<struct<mean double, sd double>>",
    )
    return with_computed_columns(
        profiles, z_scores=F.zip_with("improvements", stats_literal, standardize)
    )


def unpivot_profiles(profiles: DataFrame, catalog: Catalog) -> DataFrame:
    """Unpivot profiles to long format, with one row per unit and known attribute."""
    zipped = F.arrays_zip(catalog.name_array(), "improvements", "z_scores")
    return profiles.select(
        *UNIT_KEY, F.inline(zipped).alias("attribute", "improvement", "z_score")
    )

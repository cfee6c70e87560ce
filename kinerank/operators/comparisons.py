"""Compare hands, stimulation levels and therapies, and find the attributes that drive a ranking.

These functions take the results of an ``Analysis`` and operate per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions import labels, vectors
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.labels import (
    BOTH_THERAPIES,
    MEDICATION_ALONE,
    STIMULATION_ALONE,
)
from kinerank.functions.numbers import round_for_comparison
from kinerank.keys import UNIT_KEY
from kinerank.operators.scoring import best_element_sql
from kinerank.operators.summary import matrix_element_sql
from kinerank.operators.views import with_display_names

MIN_LEVELS_FOR_TREND = 3


def tucker_congruence(pairs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Replace two vector columns with their congruence coefficient ``phi`` and a ``status``.

    ``phi`` is null when the status is ``missing``, ``length_mismatch`` or ``not_finite``.
    """
    status = (
        F.when(F.isnull(x) | F.isnull(y), "missing")
        .when(F.array_size(x) != F.array_size(y), "length_mismatch")
        .when(vectors.all_finite(x) & vectors.all_finite(y), "ok")
        .otherwise("not_finite")
    )
    return (
        pairs.withColumns(
            {
                "status": status,
                x: vectors.scale_by_max_abs(x),
                y: vectors.scale_by_max_abs(y),
            }
        )
        .withColumn(
            "phi", F.when(F.col("status") == "ok", vectors.cosine_similarity(x, y))
        )
        .drop(x, y)
    )


def hand_congruence(units: DataFrame) -> DataFrame:
    """Compare each patient's left and right hands by attribute responsiveness and best setting."""
    spread_map = "map_from_entries(transform(responsive, j -> (attributes[j], responsiveness[j])))"
    profile = (
        f"struct({best_element_sql('conditions')} AS best, {spread_map} AS spreads)"
    )
    hand_profiles = (
        units.filter("size(ranking) > 0")
        .groupBy("patient_id")
        .agg(
            F.expr(f"first(IF(hand = 'Left', {profile}, NULL), true) AS l"),
            F.expr(f"first(IF(hand = 'Right', {profile}, NULL), true) AS r"),
        )
        .filter("l IS NOT NULL AND r IS NOT NULL")
    )
    pairs = (
        "map_values(map_zip_with(l.spreads, r.spreads, (_, a, b) -> (a AS x, b AS y)))"
    )
    shared_pairs = f"filter({pairs}, pair -> pair.x IS NOT NULL AND pair.y IS NOT NULL)"
    return with_computed_columns(hand_profiles, shared=shared_pairs).select(
        "patient_id",
        F.array_size("shared").cast("bigint").alias("n_shared"),
        vectors.cosine_similarity("shared.x", "shared.y").alias("phi"),
        F.expr("l.best AS left_condition"),
        F.expr("r.best AS right_condition"),
        F.expr("l.best = r.best AS same_best"),
    )


def medication_vs_stimulation(units: DataFrame) -> DataFrame:
    """Compare medication alone with the best stimulation alone, by score and congruence ``phi``."""

    def scored_indices_sql(pattern: str) -> str:
        return f"filter(ranking, i -> conditions[i] LIKE '{pattern}' AND scores[i] IS NOT NULL)"

    def improvements(index_col: str) -> Column:
        return F.expr(
            f"transform(responsive, j -> {matrix_element_sql('improvements', index_col)})"
        )

    therapies = with_computed_columns(
        units,
        medication=f"get({scored_indices_sql(MEDICATION_ALONE)}, 0)",
        stimulation=f"get({scored_indices_sql(STIMULATION_ALONE + '%')}, 0)",
        combined=scored_indices_sql(BOTH_THERAPIES + "%"),
    )
    return therapies.filter(
        "medication IS NOT NULL AND stimulation IS NOT NULL"
    ).select(
        *UNIT_KEY,
        F.expr("scores[medication] AS medication_score"),
        F.expr("conditions[stimulation] AS stimulation_condition"),
        F.expr("scores[stimulation] AS stimulation_score"),
        F.expr("array_max(transform(combined, i -> scores[i])) AS combined_score"),
        vectors.cosine_similarity(
            improvements("medication"), improvements("stimulation")
        ).alias("phi"),
    )


def bilateral_best_setting(ranking: DataFrame) -> DataFrame:
    """Return the setting with the best mean score across hands, and each hand's loss in score."""
    best_score = F.max(F.expr("IF(rank = 1, score, NULL)")).over(
        Window.partitionBy(*UNIT_KEY)
    )
    per_hand_aggs = [
        F.expr(f"max(IF(hand = '{hand}', {metric}, NULL)) AS {hand.lower()}_{metric}")
        for metric in ("score", "loss")
        for hand in labels.HANDS
    ]
    bilateral = (
        ranking.withColumn("loss", best_score - F.col("score"))
        .filter("score IS NOT NULL")
        .groupBy("patient_id", "condition")
        .agg(F.avg("score").alias("mean_score"), *per_hand_aggs)
        .filter("left_score IS NOT NULL AND right_score IS NOT NULL")
    )
    window = Window.partitionBy("patient_id").orderBy(
        round_for_comparison("mean_score").desc(),
        labels.condition_sort_key("condition"),
        "condition",
    )
    return (
        bilateral.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )


def level_response_trend(ranking: DataFrame) -> DataFrame:
    """Fit a least-squares line of score on stimulation level and find the top-scoring level."""
    series_key = (*UNIT_KEY, "med_state")
    level_scores = (
        ranking.filter("score IS NOT NULL AND condition RLIKE 'DBS On - (?i)level'")
        .groupBy(
            *UNIT_KEY,
            labels.med_state("condition").alias("med_state"),
            labels.condition_sort_key("condition").alias("level"),
        )
        .agg(F.avg("score").alias("score"))
    )
    peak_sort_key = F.struct(round_for_comparison("score"), -F.col("level"))
    return (
        level_scores.groupBy(*series_key)
        .agg(
            F.count("*").alias("n_levels"),
            F.regr_slope("score", "level").alias("slope"),
            F.regr_intercept("score", "level").alias("intercept"),
            F.max_by("level", peak_sort_key).alias("peak_level"),
            F.max_by("score", peak_sort_key).alias("peak_score"),
        )
        .filter(F.col("n_levels") >= MIN_LEVELS_FOR_TREND)
    )


def top_contributing_attributes(
    grid: DataFrame, catalog: Catalog, top_n: int = 3
) -> DataFrame:
    """Return the attributes that contribute most to the score of each unit's best setting."""
    window = Window.partitionBy(*UNIT_KEY).orderBy(
        round_for_comparison("contribution").desc(), "attribute"
    )
    top_attributes = (
        grid.filter("rank = 1 AND score IS NOT NULL AND weight IS NOT NULL")
        .withColumn("contribution", F.expr("weight * improvement"))
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= top_n)
    )
    return with_display_names(top_attributes, catalog).selectExpr(
        *UNIT_KEY,
        "bigint(rank) AS rank",
        "condition",
        "attribute",
        "display_name",
        "contribution",
    )

"""Compute the ``operators.scoring`` score on per-setting rows, for any data volume per hand.

Responsiveness, weights and rankings need only sums over a hand's settings, so a hand is never
collected into one row. A *setting row* is an aggregate row with additional arrays in the same
order. Variances are accumulated incrementally as mergeable moments and can spill to disk with the
hand's rows. All steps share one shuffle by patient.

Heatmaps and sensitivity analyses need the whole matrix at once, so they use unit rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog, complex_literal
from kinerank.functions.labels import condition_sort_key
from kinerank.functions.numbers import EPSILON, round_for_comparison
from kinerank.keys import SETTING_KEY, UNIT_KEY
from kinerank.operators.tallies import explode_by_attribute

_UNIT_WINDOW = "OVER (PARTITION BY patient_id, hand)"
_SETTING_WINDOW = "OVER (PARTITION BY patient_id, hand, condition)"
_ATTRIBUTE_WINDOW = "OVER (PARTITION BY patient_id, hand, other)"

# Score terms summed over the responsive attributes, where r is responsiveness and g is gain.
_TERMS = {
    "n_responsive": "1",
    "n_gains": "int(term.gains IS NOT NULL)",
    "r": "term.spreads",
    "g": "coalesce(term.gains, 0)",
    "rg": "term.spreads * coalesce(term.gains, 0)",
}


def compared(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add gains and responsiveness to setting rows that have ``means`` and a ``baseline`` label."""
    return with_responsiveness(with_gains(rows, catalog), catalog)


def with_gains(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``gains`` relative to the ``baseline`` condition, signed so higher is better."""
    signs = F.when(F.isnull("other"), complex_literal(catalog.signs, "array<double>"))
    rows_with_baseline = rows.withColumn(
        "is_baseline", F.expr("condition <=> baseline")
    ).selectExpr("*", f"max(IF(is_baseline, means, NULL)) {_ATTRIBUTE_WINDOW} AS base")
    rows_with_gains = rows_with_baseline.withColumn("signs", signs).selectExpr(
        "*",
        "array_max(means) IS NOT NULL AS has_mean",
        """transform(means, (mean, j) ->
            IF(is_baseline, NULL, nanvl(mean - base[j], NULL) * coalesce(signs[j], 1))) AS gains""",
    )
    return rows_with_gains.drop("base", "signs")


def with_responsiveness(
    rows: DataFrame, catalog: Catalog, threshold: float = EPSILON
) -> DataFrame:
    """Add ``spreads``: each attribute's responsiveness, or null if it is unresponsive."""
    stddevs = catalog.for_each(lambda j: f"stddev_samp(gains[{j}]) {_ATTRIBUTE_WINDOW}")
    masked_stddevs = (
        f"transform(spreads, r -> IF(r > {threshold} AND r < double('inf'), r, NULL))"
    )
    return rows.withColumn("spreads", stddevs).withColumn(
        "spreads", F.expr(masked_stddevs)
    )


def responsiveness(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each attribute's responsiveness, or 0 if it is unresponsive.

    Only units with a baseline and at least one candidate are included.
    """
    comparable_rows = rows.selectExpr(
        "*",
        f"max(has_mean) {_SETTING_WINDOW} AS is_measured",
        f"""max(has_mean AND is_baseline) {_UNIT_WINDOW}
            AND max(has_mean AND NOT is_baseline) {_UNIT_WINDOW} AS is_compared""",
    ).filter("is_measured AND is_compared")
    cells = explode_by_attribute(comparable_rows, catalog, "counts")
    return cells.groupBy(*UNIT_KEY, "attribute").agg(
        F.expr("count(gains[j]) AS n_candidates"),
        F.expr("coalesce(max(spreads[j]), 0) AS responsiveness"),
        F.expr("count(spreads[j]) > 0 AS is_responsive"),
    )


def weights(rows: DataFrame, catalog: Catalog, shrinkage: float) -> DataFrame:
    """Return the ``data_weight`` and ``weight`` of each responsive attribute.

    Only baseline rows are read, since every responsive attribute has a baseline value.
    """
    data_weights = explode_by_attribute(
        rows.filter("is_baseline"), catalog, "spreads"
    ).selectExpr(
        *UNIT_KEY,
        "attribute",
        "element AS responsiveness",
        f"element / sum(element) {_UNIT_WINDOW} AS data_weight",
        f"count(*) {_UNIT_WINDOW} AS k",
    )
    weight = (1 - shrinkage) * F.col("data_weight") + shrinkage / F.col("k")
    return data_weights.withColumn("weight", weight).drop("k")


def standings(rows: DataFrame, shrinkage: float) -> DataFrame:
    """Return each setting's ``score`` and ``rank``. Only candidates in ranked units get a rank."""
    updated_sums_sql = ", ".join(
        f"sums[{i}] + {term}" for i, term in enumerate(_TERMS.values())
    )
    row_sums_sql = f"""aggregate(filter(arrays_zip(spreads, gains), term -> term.spreads IS NOT NULL),
                           array_repeat(0D, {len(_TERMS)}), (sums, term) -> array({updated_sums_sql}))"""
    totals = (F.expr(f"sum(sums[{i}]) AS {name}") for i, name in enumerate(_TERMS))
    settings = (
        rows.selectExpr(
            *SETTING_KEY, "is_baseline", "has_mean", f"{row_sums_sql} AS sums"
        )
        .groupBy(*SETTING_KEY, "is_baseline")
        .agg(F.expr("max(has_mean) AS has_mean"), *totals)
        .selectExpr(
            "*",
            f"max(IF(is_baseline, n_responsive, 0)) {_UNIT_WINDOW} AS k",
            f"max(IF(is_baseline, r, 0)) {_UNIT_WINDOW} AS total",
        )
    )
    is_candidate = "k > 0 AND has_mean AND NOT is_baseline"
    # Mean gain plus a data-weighted adjustment, which is exactly zero for a single attribute.
    score_sql = f"nanvl(g / k + {1 - shrinkage}D * (rg - g / k * total) / total, NULL)"
    scored = settings.selectExpr(
        *SETTING_KEY,
        f"{is_candidate} AS is_candidate",
        f"IF({is_candidate} AND n_gains = k, {score_sql}, NULL) AS score",
    )
    rank_window = Window.partitionBy(*UNIT_KEY).orderBy(
        F.desc("is_candidate"),
        round_for_comparison("score").desc(),
        condition_sort_key("condition"),
        "condition",
    )
    rank = F.when(
        F.col("is_candidate"), F.row_number().over(rank_window).cast("bigint")
    )
    return scored.select(*SETTING_KEY, "score", rank.alias("rank"))


def get_top_two_settings(settings: DataFrame) -> DataFrame:
    """Return each unit's top two settings from ``standings``, or nulls if ``n_candidates`` is 0."""

    def value_at_rank_sql(rank: int, col_name: str) -> str:
        return f"max(IF(rank = {rank}, {col_name}, NULL))"

    return settings.groupBy(*UNIT_KEY).agg(
        F.expr(f"{value_at_rank_sql(1, 'condition')} AS condition"),
        F.expr(f"{value_at_rank_sql(1, 'score')} AS score"),
        F.expr(f"{value_at_rank_sql(2, 'condition')} AS runner_up"),
        F.expr(
            f"{value_at_rank_sql(1, 'score')} - {value_at_rank_sql(2, 'score')} AS margin"
        ),
        F.expr("count(rank) AS n_candidates"),
        F.expr("count(score) AS n_scored"),
    )

"""Score and rank each hand's settings by their dynamically weighted improvement.

Within a unit, every condition except the baseline is a candidate:

1. its *improvement* in an attribute is its change from the baseline, signed so higher is better;
2. an attribute's *responsiveness* is the standard deviation of its improvements;
3. the responsive attributes are weighted by their share of the total responsiveness, shrunk
   towards equal weights;
4. a candidate's *score* is the weighted sum of its improvements, or null if any is missing.

Attributes are not normalized, so those on a larger scale dominate.

Each step adds array columns to the unit rows of ``operators.summary``, indexed by condition,
attribute or both. No step needs a shuffle, a row sort or a Python UDF, and any can be reapplied to
evaluate a variant. In the SQL expressions, ``i`` indexes conditions and ``j`` indexes attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog, complex_literal
from kinerank.functions.evaluation import (
    with_computed_columns,
    with_independent_columns,
)
from kinerank.functions.numbers import DECIMALS, EPSILON
from kinerank.keys import UNIT_KEY
from kinerank.operators.summary import (
    matrix_element_sql,
    column,
    build_unit_matrices,
    explode_attributes,
)

DEFAULT_SHRINKAGE = 0.1


def with_baseline_values(units: DataFrame) -> DataFrame:
    """Add ``baseline_row`` and ``baseline_values`` for the ``baseline`` condition.

    Both are null if the unit does not have that condition.
    """
    baseline_index = F.expr("int(nullif(array_position(conditions, baseline), 0)) - 1")
    return with_computed_columns(
        units.withColumn("baseline_row", baseline_index),
        baseline_values="""concat(get(means, baseline_row),
                                  transform(other_means, m -> m[baseline_row]))""",
    )


def subtract_baseline(units: DataFrame) -> DataFrame:
    """Subtract the baseline's means from those of the other conditions.

    Adds the ``raw_changes`` matrix, whose rows are null for non-candidates. A unit without its
    baseline has no candidates.
    """
    return with_independent_columns(
        with_baseline_values(units),
        raw_changes="""transform(means, (row, i) -> IF(
            i != baseline_row,
            transform(row, (mean, j) -> nanvl(mean - baseline_values[j], NULL)),
            NULL))""",
        other_raw_changes="""transform(other_means, m -> transform_values(m, (i, mean) ->
            IF(i != baseline_row, nanvl(mean - m[baseline_row], NULL), NULL)))""",
    )


def orient_improvement(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``improvements`` matrix: the raw changes, negated where lower is better."""
    signs = complex_literal(catalog.signs, "array<double>")
    # Adding zero normalizes -0.0 to 0.0 for unchanged attributes.
    return with_computed_columns(
        units.withColumns(
            {"signs": signs, "other_improvements": F.col("other_raw_changes")}
        ),
        improvements="""transform(raw_changes, row ->
            zip_with(row, signs, (change, sign) -> change * sign + 0D))""",
    ).drop("signs")


def compute_responsiveness(units: DataFrame) -> DataFrame:
    """Add each attribute's non-null improvements as ``gains``, and their ``responsiveness``."""
    # Shift by the first value so that constant input has a standard deviation of exactly zero.
    stddev_sql = """aggregate(xs, 0D, (total, x) -> total + (x - xs[0]), total -> sqrt(try_divide(
        aggregate(xs, 0D, (squares, x) -> squares + pow(x - xs[0] - total / size(xs), 2)),
        size(xs) - 1)))"""
    return with_computed_columns(
        units,
        gains=f"transform(attributes, (_, j) -> {column('improvements')})",
        responsiveness=f"transform(gains, xs -> {stddev_sql})",
    )


def mask_unresponsive_attributes(
    units: DataFrame, threshold: float = EPSILON
) -> DataFrame:
    """Set ``responsiveness`` to null unless it is finite and above the threshold.

    A responsive attribute needs two candidates with different improvements and none with an
    infinite one. The indices of these attributes are added as ``responsive``.
    """
    return with_computed_columns(
        units,
        responsiveness=f"""transform(responsiveness, spread ->
            IF(spread > {threshold} AND spread < double('inf'), spread, NULL))""",
        responsive="array_compact(transform(responsiveness, (r, j) -> IF(r IS NULL, NULL, j)))",
    )


def dynamic_weights(
    units: DataFrame, shrinkage: Column | float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Add ``data_weights`` (normalized responsiveness) and the ``weights`` after shrinkage."""
    return with_computed_columns(
        units.withColumn("shrinkage", F.lit(shrinkage)),
        data_weights="""aggregate(responsive, 0D, (total, j) -> total + responsiveness[j],
                                  total -> transform(responsiveness, r -> try_divide(r, total)))""",
        weights="""transform(data_weights, share ->
            (1 - shrinkage) * share + try_divide(shrinkage, size(responsive)))""",
    ).drop("shrinkage")


def score_settings(units: DataFrame) -> DataFrame:
    """Add ``scores``, the weighted sum of improvements for each condition.

    Any null term makes the score null. SQL's ``sum`` would skip it and return a plausible but wrong
    score.
    """
    score_sql = f"aggregate(responsive, 0D, (total, j) -> total + weights[j] * {matrix_element_sql('improvements')})"
    return with_computed_columns(
        units,
        scores=f"""transform(conditions, (_, i) ->
            IF(size(responsive) = 0, NULL, nanvl({score_sql}, NULL)))""",
    )


def rank_settings(units: DataFrame) -> DataFrame:
    """Add ``ranking``: candidate indices by descending score, empty if no attribute is responsive.

    Null scores sort last, and ties are broken by the conditions' logical order.
    """
    sort_key = f"struct(score IS NULL, 0D - round(score, {DECIMALS}), i AS row)"
    return with_computed_columns(
        units,
        ranking=f"""filter(sort_array(transform(scores, (score, i) -> {sort_key})).row,
                           i -> improvements[i] IS NOT NULL AND size(responsive) > 0)""",
    )


def compare_to_baseline(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute changes, improvements and responsiveness relative to the baseline."""
    return compute_responsiveness(orient_improvement(subtract_baseline(units), catalog))


def ranked(
    units: DataFrame, shrinkage: Column | float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Compute weights, scores and the ranking from the responsiveness."""
    return rank_settings(
        score_settings(dynamic_weights(mask_unresponsive_attributes(units), shrinkage))
    )


def standings(
    aggregates: DataFrame,
    catalog: Catalog,
    baseline: str,
    shrinkage: float,
    group_col: str,
) -> DataFrame:
    """Return the ``ranked`` conditions, best first, and ``scores`` per unit and ``group_col``.

    Groups without a ranking are dropped.
    """
    matrices = build_unit_matrices(aggregates, catalog, group_col).withColumn(
        "baseline", F.lit(baseline)
    )
    units = ranked(compare_to_baseline(matrices, catalog), shrinkage).filter(
        "size(ranking) > 0"
    )
    return units.selectExpr(
        *UNIT_KEY,
        group_col,
        "transform(ranking, i -> conditions[i]) AS ranked",
        "transform(ranking, i -> scores[i]) AS scores",
    )


def to_grid(units: DataFrame) -> DataFrame:
    """Explode ranked units to one row per condition and attribute, including unrecorded pairs."""
    settings = units.selectExpr(
        "*", "posexplode(conditions) AS (i, condition)"
    ).selectExpr(
        "*",
        "condition <=> baseline AS is_baseline",
        "(i != baseline_row) IS TRUE AS is_candidate",
        "scores[i] AS score",
        "nullif(array_position(ranking, i), 0) AS rank",
    )
    return explode_attributes(settings).selectExpr(
        *UNIT_KEY,
        *("condition", "is_baseline", "is_candidate", "score", "rank", "attribute"),
        f"{matrix_element_sql('means')} AS mean_value",
        f"{matrix_element_sql('counts')} AS n_values",
        "baseline_values[j] AS baseline_value",
        f"{matrix_element_sql('raw_changes')} AS raw_change",
        f"{matrix_element_sql('improvements')} AS improvement",
        "responsiveness[j] AS responsiveness",
        "weights[j] AS weight",
    )


def best_element_sql(array_col: str) -> str:
    """Return SQL for the best setting's element in a per-condition array, or null if unranked."""
    return f"get({array_col}, get(ranking, 0))"

"""Sensitivity analysis of rankings under different weights, baselines and attribute subsets.

Each variant copies the unit's row and reapplies the final scoring steps. See
``operators.scenarios`` for variants that change the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import DECIMALS
from kinerank.keys import UNIT_KEY
from kinerank.operators import scoring
from kinerank.operators.scoring import DEFAULT_SHRINKAGE, best_element_sql
from kinerank.operators.summary import column
from kinerank.scratch import materialize
from kinerank.tasks import create_local_dataframe, spread

SHRINKAGE_PERCENTAGES = (0, 10, 25, 50, 75, 100)

_VARIANTS_PER_PART = 32
_BEST_SETTING_EXPRS = (
    f"{best_element_sql('conditions')} AS condition",
    f"{best_element_sql('scores')} AS score",
)


def shrinkage_sensitivity(
    units: DataFrame, percentages: tuple[int, ...] = SHRINKAGE_PERCENTAGES
) -> DataFrame:
    """Return each unit's best setting per shrinkage, and Spearman's rho vs. its original ranking."""
    variants = (
        units.filter("size(ranking) > 0")
        .withColumnRenamed("ranking", "usual")
        .withColumn("shrinkage_pct", F.explode(F.lit(list(percentages))))
    )
    sum_squared_rank_diffs = """aggregate(
        transform(ranking, (i, place) -> pow(place + 1 - array_position(usual, i), 2)),
        0D, (total, square) -> total + square)"""
    return scoring.ranked(variants, F.col("shrinkage_pct") / 100).selectExpr(
        *UNIT_KEY,
        "shrinkage_pct",
        *_BEST_SETTING_EXPRS,
        "ranking[0] = usual[0] AS same_best",
        f"1 - 6 * {sum_squared_rank_diffs} / (pow(size(usual), 3) - size(usual)) AS rank_correlation",
    )


def baseline_sensitivity(
    matrices: DataFrame, catalog: Catalog, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return each unit's best setting using each of its conditions as the baseline."""
    variants = _explode_variants(matrices, "conditions", "baseline")
    return (
        scoring.ranked(scoring.compare_to_baseline(variants, catalog), shrinkage)
        .filter("size(ranking) > 0")
        .selectExpr(
            *UNIT_KEY,
            "baseline",
            *_BEST_SETTING_EXPRS,
            "bigint(size(responsive)) AS n_responsive",
        )
    )


def leave_one_attribute_out(
    units: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return the best setting per omitted responsive attribute, for units with at least two."""
    masked_responsiveness = (
        "transform(responsiveness, (spread, j) -> IF(j = omitted, NULL, spread))"
    )
    variants = (
        _explode_variants(units.filter("size(responsive) > 1"), "responsive", "omitted")
        .withColumnRenamed("ranking", "usual")
        .withColumn("attribute", F.get("attributes", "omitted"))
        .withColumn("responsiveness", F.expr(masked_responsiveness))
    )
    return scoring.ranked(variants, shrinkage).selectExpr(
        *UNIT_KEY,
        "attribute",
        *_BEST_SETTING_EXPRS,
        "ranking[0] != usual[0] AS changed",
    )


def scale_sensitivity(
    units: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return each ranked unit's best setting after normalizing every attribute by its scale.

    The default score sums unnormalized attributes, so speeds outweigh durations. Here each is
    divided by the mean of its absolute means for the hand, which is nonzero if it is responsive.
    ``changed`` flags recommendations that depend on the units of measure; it is null if no ranking
    remains to compare.
    """
    scales_sql = f"""transform(transform(attributes, (_, j) -> {column("means")}), xs ->
        aggregate(xs, 0D, (total, x) -> total + abs(x) / size(xs)))"""
    normalized = with_computed_columns(
        scoring.compute_responsiveness(units.filter("size(ranking) > 0")),
        usual="ranking",
        sizes=scales_sql,
        responsiveness=F.zip_with("responsiveness", "sizes", F.try_divide),
    )
    weighted = with_computed_columns(
        scoring.dynamic_weights(
            scoring.mask_unresponsive_attributes(normalized), shrinkage
        ),
        weights=F.zip_with("weights", "sizes", F.try_divide),
    )
    return scoring.rank_settings(scoring.score_settings(weighted)).selectExpr(
        *UNIT_KEY, *_BEST_SETTING_EXPRS, "get(ranking, 0) != usual[0] AS changed"
    )


def minimal_attribute_set(
    units: DataFrame,
    catalog: Catalog,
    max_attributes: int = 5,
    shrinkage: float = DEFAULT_SHRINKAGE,
) -> DataFrame:
    """Greedily select the known attributes that reproduce the best setting for the most units.

    Each forward selection step evaluates all remaining attributes in a single pass and collects
    one count per attribute.
    """
    candidate_pairs = materialize(_pair_candidates_with_best(units, catalog))
    selected: list[int] = []
    steps = []
    for step in range(1, min(max_attributes, len(catalog.names)) + 1):
        counts = _count_agreeing_units(candidate_pairs, selected, shrinkage).collect()
        if not counts:
            break
        best = min(counts, key=lambda row: (-row.n_agree, row.position))
        selected.append(best.position)
        steps.append((step, catalog.names[best.position], best.n_agree, best.n_units))
    schema = "step int, attribute string, n_agree bigint, n_units bigint"
    return create_local_dataframe(units.sparkSession, steps, schema)


def _explode_variants(units: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into ``output_col``, distributing large arrays across tasks."""
    offsets = F.expr(
        f"explode(sequence(1, greatest(size({array_col}), 1), {_VARIANTS_PER_PART}))"
    )
    partitioned = spread(units.withColumn("start", offsets), *UNIT_KEY, "start")
    return partitioned.withColumn(
        output_col, F.explode(F.slice(array_col, "start", _VARIANTS_PER_PART))
    )


def _pair_candidates_with_best(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Pair each candidate's ``gains`` with those of its unit's best setting; drop unscored units."""
    scored = units.filter(f"{best_element_sql('scores')} IS NOT NULL")
    return scored.withColumn("i", F.explode("ranking")).select(
        *UNIT_KEY,
        F.expr("improvements[i] AS gains"),
        F.expr(f"{best_element_sql('improvements')} AS best_gains"),
        catalog.known_part("responsiveness").alias("spreads"),
        F.expr("i < ranking[0] AS wins_ties"),
    )


def _count_agreeing_units(
    candidate_pairs: DataFrame, selected: list[int], shrinkage: float
) -> DataFrame:
    """For each possible addition to ``selected``, count units whose best setting is unchanged."""
    attribute_indices = [*map(str, selected), "position"]

    def sum_product_sql(*array_cols: str) -> str:
        """Return SQL summing element-wise products over the subset's responsive attributes."""
        products = {
            j: " * ".join(f"{array_col}[{j}]" for array_col in array_cols) or "1"
            for j in attribute_indices
        }
        return " + ".join(
            f"IF(spreads[{j}] IS NULL, 0, {term})" for j, term in products.items()
        )

    def score_sql(gains_col: str) -> str:
        """Return SQL blending the weighted and unweighted means, scaled and rounded to find ties."""
        weighted_mean = f"try_divide({sum_product_sql('spreads', gains_col)}, {sum_product_sql('spreads')})"
        unweighted_mean = (
            f"try_divide({sum_product_sql(gains_col)}, {sum_product_sql()})"
        )
        return f"rint(({weighted_mean} * {1 - shrinkage}D + {unweighted_mean} * {shrinkage}D) * 1e{DECIMALS})"

    return (
        candidate_pairs.selectExpr("*", "posexplode(spreads) AS (position, spread)")
        .filter(~F.col("position").isin(selected))
        .selectExpr(
            *UNIT_KEY,
            "position",
            "wins_ties",
            f"{score_sql('gains')} AS own",
            f"{score_sql('best_gains')} AS best",
        )
        .groupBy(*UNIT_KEY, "position")
        .agg(
            F.expr(
                "max(best IS NULL OR own > best OR own = best AND wins_ties) AS beaten"
            )
        )
        .groupBy("position")
        .agg(F.expr("count_if(NOT beaten) AS n_agree"), F.count("*").alias("n_units"))
    )

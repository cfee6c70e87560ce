"""Recommend untried settings for each hand based on the whole cohort's scores.

Scores are asinh-transformed to dampen outliers and modelled as the sum of three crossed effects:
setting, patient and hand. Effects with fewer observations are shrunk more, and setting effects are
shrunk towards the mean of their medication state, so one noisy trial cannot dominate the ranking.
The effects are fitted alternately to avoid confounding a setting with the patients who tried it.

Six models are fitted together as rows of the same DataFrames: one per held-out fold and one on all
scores. Nothing is collected to the driver, and hands are never cross-joined with settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinerank.functions import labels
from kinerank.functions.numbers import clip, round_for_comparison, finite
from kinerank.keys import UNIT_KEY
from kinerank.models.linear import N_FOLDS
from kinerank.models.predictions import Predictions, score_accuracy
from kinerank.operators.ordering import quantile, with_positions
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize, materialize_as_parquet, scratch_scope

N_ITERATIONS = 2

# Shrinkage pseudo-counts: the number of extra scores assumed to show no effect.
SETTING_PRIOR, PATIENT_PRIOR, HAND_PRIOR = 5, 2, 2

# A model's ID is its held-out fold. This ID matches no fold, so it trains on all scores.
_FULL_MODEL_ID = N_FOLDS
# Clip sinh inputs to this magnitude to prevent overflow.
_MAX_SINH_INPUT = 700.0


def suggest_untried_settings(ranking: DataFrame, n_suggestions: int = 3) -> Predictions:
    """Predict scores for each unit's tried stimulation settings and its best untried ones.

    Programs that differ only in spelling are merged into one ``setting`` with their mean ``score``.
    Each such row has a ``fold``, shared by both of the patient's hands, and an out-of-fold
    ``predicted_score``. Rows with a 1-based ``suggestion`` rank are settings scored on other units
    that this unit never tried. All hands share one ranking of settings, so these are the hand's top
    untried entries, with hand-specific predicted scores. The evaluation uses the held-out scores.
    """
    stimulated = ranking.filter(labels.dbs_state("condition") == "DBS On")
    fold = F.pmod(F.xxhash64("patient_id", "setting"), F.lit(N_FOLDS)).cast("int")
    with scratch_scope(ranking.sparkSession):
        tried = materialize_as_parquet(
            stimulated.groupBy(
                *UNIT_KEY, labels.normalize_condition("condition").alias("setting")
            )
            .agg(F.avg("score").alias("score"))
            .withColumn("fold", fold)
        )
        effects, fitted = _fit_effects(tried.filter("score IS NOT NULL"))
        held_out = fitted.filter("model = fold").select(
            *tried.columns, _predicted_score()
        )
        suggested = _best_untried(tried, effects, fitted, n_suggestions)
        predictions = materialize(
            held_out.unionByName(suggested, allowMissingColumns=True)
        )
    return Predictions(
        predictions, _evaluate_predictions(predictions.filter("score IS NOT NULL"))
    )


def _fit_effects(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-model setting effects, and the scores with ``effect`` and unit effect ``own``."""
    examples = scored.withColumn(
        "model", F.expr(f"explode(sequence(0, {_FULL_MODEL_ID}))")
    )
    target = F.when(F.col("model") != F.col("fold"), finite(F.asinh("score")))
    examples = examples.withColumn("target", target)
    fitted = examples.withColumn("own", F.lit(0.0))
    for _ in range(N_ITERATIONS):
        effects = materialize_as_parquet(_setting_effects(fitted))
        fitted = _with_unit_effects(
            skew_safe_join(examples, effects, ["model", "setting"])
        )
    return effects, materialize_as_parquet(
        fitted.filter(f"model IN (fold, {_FULL_MODEL_ID})")
    )


def _setting_effects(fitted: DataFrame) -> DataFrame:
    setting_totals = (
        fitted.groupBy("model", "setting")
        .agg(
            F.expr("coalesce(sum(target - own), 0) AS total"),
            F.count("target").alias("n"),
        )
        .withColumn("med_state", labels.med_state("setting"))
    )
    prior_mean = F.expr("coalesce(try_divide(sum(total), sum(n)), 0) AS usual")
    state_means = setting_totals.groupBy("model", "med_state").agg(prior_mean)
    effect = F.expr(f"(total + {SETTING_PRIOR} * usual) / (n + {SETTING_PRIOR})")
    pooled = skew_safe_join(setting_totals, state_means, ["model", "med_state"])
    return pooled.select(
        "model", "setting", round_for_comparison(effect).alias("effect")
    )


def _with_unit_effects(examples: DataFrame) -> DataFrame:
    """Add patient plus hand effects as ``own``. Window size grows with settings, not trials."""

    def shrunk_mean(residual: str, pseudo_count: int, *keys: str) -> Column:
        window = Window.partitionBy("model", *keys)
        total = F.zeroifnull(F.sum(F.expr(residual)).over(window))
        return total / (F.count("target").over(window) + pseudo_count)

    patient_effect = shrunk_mean("target - effect", PATIENT_PRIOR, "patient_id")
    hand_effect = shrunk_mean("target - effect - own", HAND_PRIOR, *UNIT_KEY)
    return examples.withColumn("own", patient_effect).withColumn(
        "own", F.col("own") + hand_effect
    )


def _best_untried(
    tried: DataFrame, effects: DataFrame, fitted: DataFrame, n: int
) -> DataFrame:
    """Return each unit's top ``n`` untried settings, searching the top ``k + n`` if it tried ``k``."""
    is_full_model = F.col("model") == _FULL_MODEL_ID
    full_effects = effects.filter(is_full_model).withColumn("lack", -F.col("effect"))
    ranks = with_positions(full_effects, [], "lack", "setting").select(
        "setting", "effect", "position"
    )
    tried_by_unit = skew_safe_join(tried, ranks, ["setting"]).groupBy(*UNIT_KEY)
    untried_sql = (
        f"array_except(sequence(0L, count(*) + {n} - 1), collect_list(position))"
    )
    unit_effects = (
        fitted.filter(is_full_model).groupBy(*UNIT_KEY).agg(F.max("own").alias("own"))
    )
    untried = tried_by_unit.agg(F.expr(f"slice({untried_sql}, 1, {n}) AS free")).join(
        unit_effects, list(UNIT_KEY)
    )
    candidates = skew_safe_join(
        untried.withColumn("position", F.explode("free")), ranks, ["position"]
    )
    score_window = Window.partitionBy(*UNIT_KEY).orderBy(
        F.desc("predicted_score"), "setting"
    )
    predictions = candidates.select(*UNIT_KEY, "setting", _predicted_score())
    return predictions.withColumn(
        "suggestion", F.row_number().over(score_window).cast("bigint")
    )


def _predicted_score() -> Column:
    return F.sinh(clip(F.col("effect") + F.col("own"), _MAX_SINH_INPUT)).alias(
        "predicted_score"
    )


def _evaluate_predictions(scored: DataFrame) -> DataFrame:
    key_cols = (*UNIT_KEY, "setting")
    median = (
        with_positions(scored, [], "score", *key_cols)
        .agg(quantile("score", 0.5))
        .scalar()
    )
    baseline_mae = scored.select(F.abs(F.col("score") - median).alias("error")).agg(
        F.avg("error")
    )
    accuracy = score_accuracy(scored, key_cols, "n_scores")
    return accuracy.withColumn("error_of_the_median", baseline_mae.scalar())

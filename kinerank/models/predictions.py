"""Out-of-fold predictions of a trial's stimulation state, a hand's best score and missing means.

Movement attributes vary multiplicatively between patients, so all models work on a log scale.
The transform is the inverse hyperbolic sine, which also handles zero and negative values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import clip, finite
from kinerank.keys import CELL_KEY, SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.models import linear
from kinerank.operators.ordering import with_percentiles
from kinerank.operators.scoring import best_element_sql
from kinerank.operators.skew import skew_safe_join
from kinerank.operators.summary import explode_conditions
from kinerank.operators.tallies import build_trial_vectors
from kinerank.scratch import materialize

LINEAR_THRESHOLD = 1e-3
"""The transform is approximately logarithmic for magnitudes well above this threshold."""

OUTLIER_THRESHOLD = 0.75
"""A log deviation from the hand's mean level above this (about twofold) is a likely outlier."""


class Predictions(NamedTuple):
    """Prediction ``rows`` and their ``evaluation`` metrics against the observed values."""

    rows: DataFrame
    evaluation: DataFrame


def stimulation_state_classifier(
    trial_rows: DataFrame, catalog: Catalog
) -> Predictions:
    """Predict the probability ``p_on`` that a trial was stimulated, relative to the hand's others.

    The evaluation reports the area under the ROC curve over ``all`` trials and for each fold.
    """
    vectors = build_trial_vectors(trial_rows, catalog).select(
        *UNIT_KEY, "file_name", "dbs_state", "means"
    )
    trials = _with_mean_levels(vectors, catalog)
    labelled = F.array_append("deviations", F.expr("double(dbs_state = 'DBS On')"))
    moments = linear.training_moments(trials, labelled, len(catalog.names) + 1)
    log_odds = linear.predict(
        [linear.fit_discriminant(m) for m in moments], "deviations"
    )[0]
    predictions = materialize(
        trials.select(
            *TRIAL_KEY, "dbs_state", "fold", (1 / (1 + F.exp(-log_odds))).alias("p_on")
        )
    )
    # Compute the AUC from the mean ranks of the two classes (Mann-Whitney U).
    auc = """0.5 + (avg(IF(dbs_state = 'DBS On', percentile, NULL))
                     - avg(IF(dbs_state = 'DBS On', NULL, percentile))) / 100 AS area_under_roc"""
    scopes = predictions.withColumn(
        "scope", F.expr("explode(array('all', 'fold ' || fold))")
    )
    ranked = with_percentiles(scopes, ["scope"], "p_on", *TRIAL_KEY).groupBy("scope")
    return Predictions(
        predictions, ranked.agg(F.count("*").alias("n_trials"), F.expr(auc))
    )


def predict_best_score(ranked: DataFrame, catalog: Catalog) -> Predictions:
    """Predict each scored unit's best score as ``predicted_score``, using only its baseline."""
    features = _to_log_scale(catalog.known_part("baseline_values")).alias("features")
    best = ranked.select(
        *UNIT_KEY, F.expr(best_element_sql("scores")).alias("score"), features
    )
    units = materialize(linear.with_fold(best.filter("score IS NOT NULL")))
    labelled = F.array_append("features", _asinh(F.col("score")))
    moments = linear.training_moments(units, labelled, len(catalog.names) + 1)
    predicted = _sinh(
        linear.predict([linear.fit_ridge(m) for m in moments], "features")[0]
    )
    predictions = materialize(
        units.select(*UNIT_KEY, "score", "fold", predicted.alias("predicted_score"))
    )
    return Predictions(predictions, score_accuracy(predictions, UNIT_KEY, "n_units"))


def score_accuracy(
    predictions: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the row count, Spearman correlation and MAE of ``predicted_score`` vs. ``score``."""
    unpivoted = predictions.unpivot(
        list(key_cols), ["score", "predicted_score"], "side", "value"
    )
    return (
        with_percentiles(unpivoted, ["side"], "value", *key_cols)
        .groupBy(*key_cols)
        .pivot("side", ["score", "predicted_score"])
        .agg(F.max("value").alias("value"), F.max("percentile").alias("rank"))
        .selectExpr(
            f"count(*) AS {count_col}",
            """try_divide(covar_pop(score_rank, predicted_score_rank),
                          stddev_pop(score_rank) * stddev_pop(predicted_score_rank)) AS spearman""",
            "avg(abs(predicted_score_value - score_value)) AS mean_absolute_error",
        )
    )


def impute_missing_means(matrices: DataFrame, catalog: Catalog) -> Predictions:
    """Compute each cell's ``estimate`` from the unit's other cells and impute nulls in ``filled``.

    The estimate is the attribute's mean level across the hand's other settings, plus a deviation
    predicted from this setting's other attributes. If the hand has no other observation of the
    attribute, it is predicted directly from the values of the other attributes.
    """
    width = len(catalog.names)
    observed = F.transform(catalog.known_part("means"), finite).alias("means")
    means = explode_conditions(matrices, means="means").select(*SETTING_KEY, observed)
    settings = _with_mean_levels(means, catalog)
    inliers = settings.filter(
        f"exists(deviations, d -> abs(d) >= {OUTLIER_THRESHOLD}) IS NOT TRUE"
    )

    def fit_predict(vector_col: str) -> Column:
        moments = linear.training_moments(inliers, F.col(vector_col), width)
        return linear.predict(
            [linear.fit_ridge_per_feature(m) for m in moments], vector_col
        )

    vectors = settings.withColumns(
        {"shifts": fit_predict("deviations"), "guesses": fit_predict("logs")}
    )
    cells = F.arrays_zip(catalog.name_array(), "means", "levels", "shifts", "guesses")
    predictions = (
        materialize(vectors.drop("logs", "deviations"))
        .select(
            "*", F.inline(cells).alias("attribute", "value", "level", "shift", "guess")
        )
        .filter("value IS NOT NULL OR level IS NOT NULL")
        .withColumn(
            "estimate",
            _sinh(F.expr("coalesce(level + shift, guess)")) * LINEAR_THRESHOLD,
        )
        .selectExpr(
            *CELL_KEY,
            "value AS observed",
            "fold",
            "estimate",
            "coalesce(value, estimate) AS filled",
        )
    )
    relative_error = "try_divide(abs(estimate - observed), abs(observed))"
    evaluation = predictions.groupBy("attribute").agg(
        F.count("observed").alias("n_observed"),
        F.expr("count_if(observed IS NULL) AS n_filled"),
        F.expr(
            f"percentile_approx({relative_error}, 0.5, 1000) AS median_relative_error"
        ),
    )
    return Predictions(predictions, evaluation)


def _to_log_scale(means: Column | str) -> Column:
    return F.transform(means, lambda mean: _asinh(mean / LINEAR_THRESHOLD))


def _asinh(value: Column) -> Column:
    """Return asinh, or null on overflow. Avoids Spark's cancellation error for large negatives."""
    return finite(F.signum(value) * F.asinh(F.abs(value)))


def _sinh(value: Column) -> Column:
    """Invert the asinh transform, clipping the input to prevent overflow."""
    return F.sinh(clip(value, 700.0))


def _with_mean_levels(vectors: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``fold`` and three vector columns derived from ``means``.

    ``logs`` holds the log-scaled means, ``levels`` their leave-one-out average within the unit, and
    ``deviations`` the difference, clipped to ``OUTLIER_THRESHOLD``.
    """
    scaled = materialize(vectors.withColumn("logs", _to_log_scale("means")))
    sums = catalog.for_each(
        lambda i: f"struct(sum(logs[{i}]) AS sum, count(logs[{i}]) AS n)"
    )
    totals = scaled.groupBy(*UNIT_KEY).agg(sums.alias("totals"))
    levels = """zip_with(totals, logs,
        (total, own) -> try_divide(total.sum - coalesce(own, 0), total.n - int(own IS NOT NULL)))"""
    deviations = F.zip_with(
        "logs", "levels", lambda value, level: clip(value - level, OUTLIER_THRESHOLD)
    )
    return (
        with_computed_columns(
            skew_safe_join(scaled, totals, UNIT_KEY),
            levels=levels,
            deviations=deviations,
        )
        .drop("totals")
        .transform(linear.with_fold)
    )

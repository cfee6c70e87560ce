"""Linear models cross-fitted by patient.

Each patient is assigned to one fold and scored by a model trained on the other folds. A single pass
computes the moments of all folds, and every model is solved from them in closed form. An iterative
optimiser would scan the data dozens of times per fold and target.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.models.moments import Moments, moments_by
from kinerank.tasks import to_list_array, to_matrix

N_FOLDS = 5

FEATURE_CLIP_STDS = 4.0
"""Features are clipped to this many standard deviations from the mean to limit outlier impact."""


class LinearModel(NamedTuple):
    """Multi-output linear model that imputes missing features with their mean."""

    centre: np.ndarray
    reach: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one row of predicted targets for each row of features."""
        centred = np.nan_to_num(features - self.centre).clip(-self.reach, self.reach)
        return centred @ self.coefficients + self.intercepts


def with_fold(rows: DataFrame) -> DataFrame:
    """Add a ``fold`` column by hashing the patient ID."""
    return rows.withColumn(
        "fold", F.pmod(F.xxhash64("patient_id"), F.lit(N_FOLDS)).cast("int")
    )


def training_moments(rows: DataFrame, vector: Column, width: int) -> list[Moments]:
    """Return each fold's training moments, summed over all other folds."""
    fold_moments = moments_by(rows, F.col("fold"), vector, width)
    return [
        sum(
            (fold_moments[i] for i in range(N_FOLDS) if i != held_out),
            Moments.empty(width),
        )
        for held_out in range(N_FOLDS)
    ]


def predict(models: Sequence[LinearModel], features: Column | str) -> Column:
    """Predict each row's targets using the model for its ``fold``."""

    @F.arrow_udf("array<double>")
    def predict_by_fold(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        fold_ids = folds.to_numpy()
        predictions = np.empty((len(matrix), len(models[0].intercepts)))
        for fold, model in enumerate(models):
            predictions[fold_ids == fold] = model.predict(matrix[fold_ids == fold])
        return to_list_array(predictions)

    return predict_by_fold("fold", features)


def fit_ridge(moments: Moments, penalty: float = 0.1) -> LinearModel:
    """Fit a ridge regression of the last vector element on the others."""
    covariance = moments.covariance
    coefficients = np.linalg.solve(
        _add_ridge_penalty(covariance[:-1, :-1], penalty), covariance[:-1, -1:]
    )
    return _build_model(moments, coefficients, moments.mean[-1:])


def fit_discriminant(moments: Moments, penalty: float = 0.001) -> LinearModel:
    """Fit a linear discriminant (LDA) for the log odds that the last element is 1 rather than 0."""
    covariance = moments.covariance
    prior = (moments.mean[-1] * moments.count + 0.5) / (moments.count + 1)
    mean_diff = covariance[:-1, -1] / max(covariance[-1, -1], 1e-12)
    within_class_cov = covariance[:-1, :-1] - np.outer(mean_diff, covariance[:-1, -1])
    coefficients = np.linalg.solve(
        _add_ridge_penalty(within_class_cov, penalty), mean_diff
    )
    intercept = np.log(prior / (1 - prior)) + (prior - 0.5) * (coefficients @ mean_diff)
    return _build_model(moments, coefficients[:, None], np.array([intercept]))


def fit_ridge_per_feature(moments: Moments, penalty: float = 0.001) -> LinearModel:
    """Fit a ridge regression of each feature on all the others, excluding itself."""
    precision = np.linalg.inv(_add_ridge_penalty(moments.covariance, penalty))
    coefficients = -precision / precision.diagonal()
    np.fill_diagonal(coefficients, 0)
    return _build_model(moments, coefficients, moments.mean)


def _add_ridge_penalty(covariance: np.ndarray, penalty: float) -> np.ndarray:
    """Scale each variance by ``1 + penalty``, equivalent to ridge on standardised features."""
    return covariance + np.diag(covariance.diagonal().clip(min=0) * penalty + 1e-9)


def _build_model(
    moments: Moments, coefficients: np.ndarray, intercepts: np.ndarray
) -> LinearModel:
    features = slice(len(coefficients))
    stds = np.sqrt(moments.covariance.diagonal()[features].clip(min=0))
    return LinearModel(
        moments.mean[features], FEATURE_CLIP_STDS * stds, coefficients, intercepts
    )

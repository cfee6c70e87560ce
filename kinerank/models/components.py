"""Principal component analysis (PCA) of attribute improvements."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.labels import MEDICATION_ALONE, STIMULATION_ALONE
from kinerank.functions.numbers import EPSILON
from kinerank.models.moments import Moments, moments_by
from kinerank.operators.profiles import improvement_vectors
from kinerank.tasks import create_local_dataframe

N_COMPONENTS = 4

# Sums of squares cannot resolve a standard deviation below this fraction of the mean.
_RESOLUTION = 1e-7


def response_components(
    profiles: DataFrame, catalog: Catalog, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return the leading principal components of the response profiles, with their loadings.

    Each component is signed so that its largest loading is positive. The result is empty unless
    there are more profiles than components.
    """
    moments = moments_by(profiles, F.lit(0), F.col("z_scores"), len(catalog.names))[0]
    rows = []
    if moments.count > n_components:
        variances, axes = _principal_axes(moments.covariance)
        variance_ratios = variances / (variances.sum() or 1)
        for i, axis in enumerate(axes[:n_components]):
            for name, loading in zip(catalog.names, axis):
                rows.append((i + 1, name, loading, variances[i], variance_ratios[i]))
    schema = "component int, attribute string, loading double, variance double, variance_share double"
    return create_local_dataframe(profiles.sparkSession, rows, schema)


def component_congruence(
    units: DataFrame, catalog: Catalog, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return the pairwise congruence of the stimulation-only and medication-only components.

    Components are computed from each therapy's correlation matrix. The result is empty if either
    therapy has too few complete observations or an attribute with zero variance.
    """
    is_stimulation = F.col("condition").startswith(STIMULATION_ALONE)
    is_monotherapy = is_stimulation | (F.col("condition") == MEDICATION_ALONE)
    observations = improvement_vectors(units, catalog, is_monotherapy)
    moments = moments_by(
        observations, is_stimulation, F.col("improvements"), len(catalog.names)
    )
    therapies = (moments[True], moments[False])
    rows = []
    if all(
        therapy.count > n_components and _all_have_variance(therapy)
        for therapy in therapies
    ):
        stimulation, medication = (
            _principal_axes(_correlation(t))[1] for t in therapies
        )
        phi = np.abs(stimulation[:n_components] @ medication[:n_components].T)
        sample_sizes = [therapy.count for therapy in therapies]
        rows = [
            (i + 1, j + 1, value, *sample_sizes)
            for (i, j), value in np.ndenumerate(phi)
        ]
    schema = (
        "stimulation_component int, medication_component int, phi double, "
        "n_stimulation bigint, n_medication bigint"
    )
    return create_local_dataframe(units.sparkSession, rows, schema)


def _principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the matching eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    axes = eigenvectors.T[::-1]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenvalues[::-1].clip(min=0), axes * np.sign(largest_loadings)


def _all_have_variance(moments: Moments) -> bool:
    min_std = np.maximum(EPSILON, _RESOLUTION * np.abs(moments.mean))
    return bool((moments.covariance.diagonal() > min_std**2).all())


def _correlation(moments: Moments) -> np.ndarray:
    stds = np.sqrt(moments.covariance.diagonal())
    return moments.covariance / np.outer(stds, stds)

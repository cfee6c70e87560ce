"""Response phenotypes: k-means clusters of the response profiles.

MLlib's k-means is seeded per partition, so its results depend on how the input is partitioned.
This implementation samples deterministically by hashing each profile's key. Multiple runs are
initialised from all profiles with k-means++ and share one pass over the data per iteration. The
run with the lowest total cost is selected. Each pass collects one row per run and cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog, complex_literal
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import EPSILON
from kinerank.functions.vectors import squared_distance
from kinerank.keys import UNIT_KEY
from kinerank.scratch import materialize
from kinerank.tasks import create_local_dataframe, to_list_array, to_matrix

N_STARTS = 16
MAX_PASSES = 200

MAX_REASSIGNED_FRACTION = 0.01
MIN_GAIN = 0.001
"""A run has converged once a pass reassigns few profiles and its relative cost drop is small."""


class Phenotypes(NamedTuple):
    """Each unit's assignment (``members``) and each phenotype's size and mean (``centres``)."""

    members: DataFrame
    centres: DataFrame


class _Clustering(NamedTuple):
    """The clusters formed by assigning each profile to the nearest centre in ``anchors``."""

    anchors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float


def response_phenotypes(
    profiles: DataFrame, catalog: Catalog, k: int = 4
) -> Phenotypes:
    """Cluster the profiles into ``k`` phenotypes, numbered from 1 by descending size."""
    profiles = materialize(profiles.select(*UNIT_KEY, "z_scores"))
    empty = _Clustering(*np.zeros((3, 0)), 0)
    converged = _run_kmeans(profiles, _init_centres(profiles, k))
    anchors, sizes, means, _ = min(
        converged, key=lambda c: (-len(c.sizes), c.cost), default=empty
    )
    phenotype_ids = np.argsort(np.argsort(-sizes, kind="stable")) + 1

    @F.arrow_udf("phenotype int, distance double")
    def assign(z_scores: pa.Array) -> pa.Array:
        points = to_matrix(z_scores)
        clusters = _squared_distances(points, anchors).argmin(axis=1)
        distances = np.linalg.norm(points - means[clusters], axis=1)
        columns = [phenotype_ids[clusters].astype(np.int32), distances]
        return pa.StructArray.from_arrays(columns, ["phenotype", "distance"])

    members = profiles.withColumn("placed", assign("z_scores")).select(
        *UNIT_KEY, "placed.*"
    )
    centres = [
        (phenotype_id, size, name, z_score)
        for phenotype_id, size, mean in zip(
            phenotype_ids.tolist(), sizes.tolist(), means.tolist()
        )
        for name, z_score in zip(catalog.names, mean)
    ]
    schema = "phenotype int, n_units bigint, attribute string, mean_z_score double"
    return Phenotypes(
        members, create_local_dataframe(profiles.sparkSession, centres, schema)
    )


def _init_centres(profiles: DataFrame, k: int) -> list[np.ndarray]:
    """Sample ``k`` centres per run with k-means++, or fewer if there are fewer distinct profiles.

    Taking the minimum of an exponential variate divided by the weight samples a profile with
    probability proportional to its weight.
    """
    runs: list[list] = [[] for _ in range(N_STARTS)]
    for step in range(k):
        run_centres = F.posexplode(
            complex_literal(runs, "array<array<array<double>>>")
        ).alias("start", "own")
        distances = F.transform(
            "own", lambda centre: squared_distance("z_scores", centre)
        )
        weight = F.coalesce(F.array_min(distances), F.lit(1.0))
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*UNIT_KEY, "start", F.lit(step)), 12) + 1
        ) / 2.0**52
        sampled = (
            with_computed_columns(profiles.select("*", run_centres), weight=weight)
            .filter(F.col("weight") > EPSILON**2)
            .groupBy("start")
            .agg(F.min_by("z_scores", -F.log(uniform) / F.col("weight")))
        )
        for run_id, centre in sampled.collect():
            runs[run_id].append(centre)
    return [np.array(centres) for centres in runs if centres]


def _run_kmeans(
    profiles: DataFrame, initial_centres: list[np.ndarray]
) -> Iterator[_Clustering]:
    """Iterate Lloyd's algorithm for all runs at once, yielding each run as it converges."""
    active_runs = [
        _Clustering(centres, np.zeros(0), centres, np.inf)
        for centres in initial_centres
    ]
    for _ in range(MAX_PASSES):
        if not active_runs:
            return
        results = zip(active_runs, _lloyd_pass(profiles, active_runs))
        active_runs = []
        for previous, (updated, n_reassigned) in results:
            is_stable = n_reassigned <= MAX_REASSIGNED_FRACTION * updated.sizes.sum()
            if is_stable and updated.cost + EPSILON >= (1 - MIN_GAIN) * previous.cost:
                yield previous
            else:
                active_runs.append(updated)
    raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes.")


def _lloyd_pass(
    profiles: DataFrame, runs: list[_Clustering]
) -> list[tuple[_Clustering, int]]:
    """Return each run's clustering and reassignment count after one Lloyd iteration."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["z_scores"])
            for run_id, run in enumerate(runs):
                distances = _squared_distances(points, run.means)
                nearest = distances.argmin(axis=1)
                clusters = np.arange(len(run.means))
                reassigned = nearest != _squared_distances(points, run.anchors).argmin(
                    axis=1
                )
                stats = np.column_stack(
                    [np.ones(len(points)), reassigned, distances.min(1), points]
                )
                sums = to_list_array((clusters[:, None] == nearest) @ stats)
                yield pa.record_batch(
                    {
                        "start": np.full(len(clusters), run_id),
                        "cluster": clusters,
                        "sums": sums,
                    }
                )

    width = 3 + runs[0].means.shape[1]
    cluster_sums = (
        profiles.select("z_scores")
        .mapInArrow(
            compute_partial_sums, "start bigint, cluster bigint, sums array<double>"
        )
        .groupBy("start", "cluster")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(sums[{i}])' for i in range(width))}) AS sums"
            )
        )
    )
    rows = sorted(cluster_sums.filter("sums[0] > 0").collect())
    results = []
    for run_id, run in enumerate(runs):
        _, clusters, sums = map(
            np.array, zip(*(row for row in rows if row.start == run_id))
        )
        (sizes, n_reassigned, costs), means = sums[:, :3].T, sums[:, 3:] / sums[:, :1]
        anchors = run.means[clusters]
        cost = max(costs.sum() - sizes @ ((means - anchors) ** 2).sum(axis=1), 0)
        results.append(
            (_Clustering(anchors, sizes.astype(int), means, cost), n_reassigned.sum())
        )
    return results


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)

"""Find near-duplicate vectors exactly, using int8 quantisation for most of the arithmetic.

A unit vector is ``u = s * q + r``, with integers ``q`` in [-127, 127], a scale ``s`` and a residual
of known norm ``e``. By the Cauchy-Schwarz inequality, the quantised dot product of two vectors
differs from their cosine similarity by at most ``e1 + e2 + e1 * e2``. Only pairs that could reach
the threshold within that bound are recomputed in double precision, so there are no false negatives.

A large label is first partitioned into Voronoi cells around sampled pivot vectors. If two vectors
are within a given angle, each is at most twice that angle further from the other's pivot than from
its own. A vector is therefore replicated only to the tiles of cells within that margin, which are
few when the data is clustered.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.support import tiles
from kinerank.llm.support.arrays import lengths_to_offsets
from kinerank.llm.support.columns import digest, uniform
from kinerank.llm.support.tiles import COMMON_CELL
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet
from kinerank.tasks import spread, to_matrix

CHUNK_VECTORS = 2048

_QUANTISATION_LEVELS = 127
# Allows for rounding error in the bound itself, which is evaluated in single precision.
_ROUNDING_TOLERANCE = 1e-5
_STRIP_ROWS = 256
_MAX_PIVOTS = 1024
# Allows for rounding error in three angles, which is largest near zero.
_ANGLE_TOLERANCE = 1e-5


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, chunk_vectors: int = CHUNK_VECTORS
) -> DataFrame:
    """Link rows within a ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    For every row, returns ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest ``vec_id`` in its connected component) and ``kept`` (whether
    ``component_id`` is its own id).

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Vectors of different dimensions are not compared. Duplicate
    rows count as ordinary copies, and rows with the same ``vec_id`` share a component. The
    threshold is inclusive, other columns are not read, and empty input gives empty output.
    Identical vectors are compared once; cost is quadratic in a cluster's distinct vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must be in [-1, 1].")
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    items = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, digest("label", "embedding")).alias("content"),
        digest("label", F.size("embedding")).alias("group"),
        "embedding",
    )
    members = tiles.distinct_members(items, "group", "embedding")
    cells = materialize_as_parquet(_assign_cells(members, threshold, chunk_vectors))
    chunks = tiles.with_chunks(
        cells, F.lit(1), chunk_vectors, partial(F.array_contains, "near")
    )
    chunked_members = chunks.drop("near", "cell").join(members.drop("group"), "content")
    links = tiles.link_in_tiles(
        chunked_members, partial(_compare_vectors, threshold=threshold)
    )
    return tiles.with_components(
        items.select("id", "content"), members, links
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _assign_cells(
    members: DataFrame, threshold: float, chunk_vectors: int
) -> DataFrame:
    """Assign each member a ``cell``, and list in ``near`` the cells that could contain a match.

    A group has roughly one pivot per full chunk. A group without pivots uses ``COMMON_CELL``.
    """
    angle_margin = 2 * np.arccos(threshold) + _ANGLE_TOLERANCE

    def assign_to_pivots(rows: pa.Table) -> pa.Table:
        pivots = rows.filter(pc.field("is_pivot")).sort_by("content")
        points = rows.filter(~pc.field("is_pivot"))
        cell_ids = np.array([COMMON_CELL])
        angles = np.zeros((len(points), 1))
        if len(pivots) and len(points):
            cell_ids = COMMON_CELL + 1 + np.arange(len(pivots))
            angles = np.arccos(
                (_unit_vectors(points) @ _unit_vectors(pivots).T).clip(-1, 1)
            )
        is_near = angles <= angles.min(axis=1, keepdims=True) + angle_margin
        offsets = lengths_to_offsets(is_near.sum(axis=1))
        nearby_cells = pa.ListArray.from_arrays(offsets, cell_ids[is_near.nonzero()[1]])
        columns = (
            points["content"],
            points["group"],
            cell_ids[angles.argmin(axis=1)],
            nearby_cells,
        )
        return pa.table(columns, ["content", "group", "cell", "near"])

    with_counts = skew_safe_join(members, members.groupBy("group").count(), ["group"])
    n_parts = F.ceil(F.col("count") / chunk_vectors)
    n_pivots = F.least(n_parts - 1, F.lit(_MAX_PIVOTS))
    is_pivot = uniform(F.lit("pivot"), "content") < n_pivots / F.col("count")
    columns = "group", "content", "embedding"
    hash_part = F.pmod(F.xxhash64("content"), n_parts).alias("part")
    all_parts = F.explode(F.sequence(F.lit(0), n_parts - 1))
    rows = with_counts.select(
        *columns, hash_part, F.lit(False).alias("is_pivot")
    ).union(with_counts.filter(is_pivot).select(*columns, all_parts, F.lit(True)))
    schema = "content binary, group binary, cell bigint, near array<bigint>"
    return (
        spread(rows, "group", "part")
        .groupBy("group", "part")
        .applyInArrow(assign_to_pivots, schema)
    )


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with the residual norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (
            np.abs(normalised).max(axis=1, keepdims=True) / _QUANTISATION_LEVELS
        ).astype(np.float32)
        codes = np.rint(normalised / scales).astype(np.int8)
        errors = np.linalg.norm(
            normalised - codes * scales.astype(float), axis=1, keepdims=True
        )
        return cls(codes, scales, errors.astype(np.float32))

    def cosine_bounds(self, other: QuantisedVectors) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every pair."""
        # NumPy matmul is only fast for floats; this dtype represents every partial sum exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error_bound = (
            self.errors + _ROUNDING_TOLERANCE + (1 + self.errors) * other.errors.T
        )
        return products * self.scales * other.scales.T + error_bound


def _compare_vectors(
    left: pa.Table, right: pa.Table, wanted: np.ndarray, threshold: float
) -> np.ndarray:
    left_vecs = _scaled_vectors(left)
    right_vecs = _scaled_vectors(right)
    left_norms = np.linalg.norm(left_vecs, axis=1)
    right_norms = np.linalg.norm(right_vecs, axis=1)
    quantised = QuantisedVectors.of(right_vecs)
    candidates = wanted.copy()
    for start in range(0, len(left_vecs), _STRIP_ROWS):
        batch = slice(start, start + _STRIP_ROWS)
        candidates[batch] &= (
            QuantisedVectors.of(left_vecs[batch]).cosine_bounds(quantised) >= threshold
        )
    linked = np.zeros_like(wanted)
    for row in np.flatnonzero(candidates.any(axis=1)):
        cols = np.flatnonzero(candidates[row])
        cosines = (
            right_vecs[cols] @ left_vecs[row] / (right_norms[cols] * left_norms[row])
        )
        linked[row, cols] = cosines >= threshold
    return linked


def _unit_vectors(members: pa.Table) -> np.ndarray:
    vectors = _scaled_vectors(members)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _scaled_vectors(members: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    vectors = to_matrix(members["embedding"].combine_chunks()).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])

"""Nearest-neighbour search over same-hand response profiles, by congruence (cosine similarity).

Profiles are packed into blocks of bounded size. Each block pair is compared with one matrix
multiplication, and only each profile's top-k matches are emitted as rows. The exact and approximate
searches differ in how they generate candidate block pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinerank.functions.numbers import DECIMALS, round_for_comparison
from kinerank.keys import UNIT_KEY
from kinerank.operators.ordering import with_positions
from kinerank.operators.skew import skew_safe_join, with_hash_chunks
from kinerank.scratch import materialize
from kinerank.tasks import flat_map_rows, spread, to_list_array, to_matrix

BLOCK_SIZE = 1024

PERMUTATIONS_PER_PASS = 8
SIGNATURE_BITS = 48

MAX_SINGLE_HIT_FRACTION = 0.1
"""The approximate search stops when at most this fraction of its matches were found only once."""

_SITE_KEYS = ("site_code", "hand")
_CELL_KEYS = (*_SITE_KEYS, "cell")

# Keeps pruning bounds conservative under rounding errors and near ties.
_TOLERANCE = 1e-6


def similar_patients_in_site(
    profiles: DataFrame, folders: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each profile's exact ``k`` nearest neighbours in its site, with their best setting.

    Each site is partitioned into Voronoi cells around sampled pivot profiles; most sites have one
    cell. Matches within a profile's own block give a lower bound on its k-th best similarity. The
    profile then probes only the cells whose boundary is close enough to allow a better match.
    """
    sites = folders.filter("site_code IS NOT NULL").select("patient_id", "site_code")
    site_profiles = profiles.select(*UNIT_KEY, "condition", "z_scores").join(
        sites, "patient_id"
    )
    chunked = materialize(
        with_hash_chunks(site_profiles, _SITE_KEYS, "patient_id", block_size // 2)
    )
    pivots = _first(chunked, (*_SITE_KEYS, "chunk"), F.xxhash64(*UNIT_KEY), 1)
    pivot_pages = _blocks(
        pivots.withColumn("page", F.expr(f"chunk DIV {block_size}")),
        *_SITE_KEYS,
        "page",
    )
    pivot_pages = materialize(pivot_pages.withColumnRenamed("block", "pivots"))
    assigned = materialize(_assign_cells(chunked, pivot_pages))
    probe_blocks = _build_probe_blocks(
        with_hash_chunks(assigned, _CELL_KEYS, "patient_id", block_size), pivot_pages, k
    )
    # Ties break on the lowest id, so only the first k + 1 identical profiles can be neighbours.
    candidates = _first(assigned, (*_CELL_KEYS, "z_scores"), F.col("patient_id"), k + 1)
    candidate_blocks = _blocks(
        with_hash_chunks(candidates, _CELL_KEYS, "patient_id", block_size),
        *_CELL_KEYS,
        "chunk",
    )
    block_pairs = skew_safe_join(
        probe_blocks, candidate_blocks.withColumnRenamed("block", "others"), _CELL_KEYS
    )
    nearest = _select_top_k(_top_k_block_matches(block_pairs, k), k)
    return nearest.select(*UNIT_KEY, "rank", "neighbor_id", "phi", "neighbor_condition")


def approx_similar_patients(
    profiles: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each profile's approximate ``k`` nearest neighbours in the cohort, with high recall.

    Sorting by random-projection LSH signatures places similar profiles close together, and only
    profiles in the same block of a permutation are compared. Agreement between independent
    permutations indicates few missed neighbours, so permutations are added until nearly all matches
    have been found more than once.
    """
    keys = ("hand", "order", "stretch")
    # Use equal-sized blocks so that the last one also has enough candidates.
    block_index = F.expr(f"position * ceil(n_values / {block_size}) DIV n_values")
    top_matches = None
    for seed in count():
        signatures = F.posexplode(_signatures("z_scores", seed)).alias(
            "order", "signature"
        )
        hashed = profiles.select(*UNIT_KEY, "condition", "z_scores", signatures)
        ordered = with_positions(hashed, ("hand", "order"), "signature", "patient_id")
        blocks = _blocks(ordered.withColumn("stretch", block_index), *keys)
        permutation_id = F.col("order") + seed * PERMUTATIONS_PER_PASS
        matches = _top_k_block_matches(
            _pair_with_self(blocks), k, permutation_id
        ).selectExpr(
            *UNIT_KEY,
            "neighbor_id",
            "phi",
            "origin AS first_order",
            "origin AS last_order",
        )
        if top_matches is not None:
            matches = matches.unionByName(top_matches.drop("rank"))
        top_matches = materialize(_select_top_k(_merged(matches), k))
        [single_hit_fraction] = top_matches.selectExpr(
            "coalesce(avg(int(first_order = last_order)), 0)"
        ).first()
        if single_hit_fraction <= MAX_SINGLE_HIT_FRACTION:
            return top_matches.drop("first_order", "last_order")


def _merged(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, tracking the first and last permutation to find each or a tied match.

    Given many identical profiles, each permutation finds different ones; this counts as agreement.
    """
    grouped = matches.repartition(*UNIT_KEY).groupBy(*UNIT_KEY, "neighbor_id")
    tie_window = Window.partitionBy(*UNIT_KEY, round_for_comparison("phi"))
    return grouped.agg(
        F.max("phi").alias("phi"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    ).withColumns(
        {
            "first_order": F.min("first_order").over(tie_window),
            "last_order": F.max("last_order").over(tie_window),
        }
    )


def _join_pivots(chunked: DataFrame, pivot_pages: DataFrame, *keys: str) -> DataFrame:
    """Pack each chunk into a block and join it to every page of its site's pivots."""
    joined = skew_safe_join(_blocks(chunked, *keys, "chunk"), pivot_pages, _SITE_KEYS)
    return spread(joined, *keys, "chunk", "page").drop("chunk", "page")


def _assign_cells(profiles: DataFrame, pivot_pages: DataFrame) -> DataFrame:
    """Assign each profile to its nearest ``pivot``, whose patient id identifies the ``cell``."""

    def find_nearest_pivots(site_code, hand, block, pivots) -> Iterator[tuple]:
        pivot_vectors = _unit_vectors(pivots)
        phi = _unit_vectors(block) @ pivot_vectors.T
        nearest = phi.argmax(axis=1)
        vectors = block["vectors"].reshape(len(phi), -1)
        cells = zip(phi.max(axis=1), pivots["ids"][nearest], pivot_vectors[nearest])
        for profile in zip(block["ids"], block["conditions"], vectors, cells):
            yield site_code, hand, *profile

    profile_cols = (*_SITE_KEYS, "patient_id", "condition", "z_scores")
    schema = (
        "site_code string, hand string, patient_id string, condition string, "
        "z_scores array<double>, nearest struct<phi: double, cell: string, pivot: array<double>>"
    )
    nearest_per_page = flat_map_rows(
        _join_pivots(profiles, pivot_pages, *_SITE_KEYS), find_nearest_pivots, schema
    )
    assigned = nearest_per_page.groupBy(*profile_cols).agg(
        F.max("nearest").alias("nearest")
    )
    return assigned.select(*profile_cols, "nearest.cell", "nearest.pivot")


def _build_probe_blocks(
    assigned: DataFrame, pivot_pages: DataFrame, k: int
) -> DataFrame:
    """Build, for each cell, blocks of the profiles that may have a top-``k`` match in it."""

    def generate_probes(site_code, hand, cell, pivot, block, pivots) -> Iterator[tuple]:
        unit_vectors = _unit_vectors(block)
        phi = unit_vectors @ unit_vectors.T
        np.fill_diagonal(phi, -1)
        lower_bound = np.partition(phi, -k, axis=1)[:, [-k]] if len(phi) > k else -1
        normals = pivot - _unit_vectors(pivots)
        boundary_distance = (
            unit_vectors
            @ normals.T
            / np.linalg.norm(normals, axis=1).clip(min=_TOLERANCE)
        )
        should_probe = (
            np.sqrt(1 - boundary_distance.clip(0, 1) ** 2) >= lower_bound - _TOLERANCE
        )
        for cell_idx in np.flatnonzero(should_probe.any(axis=0)):
            mask = should_probe[:, cell_idx]
            probe_block = block["ids"][mask], unit_vectors[mask].ravel()
            yield site_code, hand, pivots["ids"][cell_idx], probe_block

    schema = (
        "site_code string, hand string, cell string, "
        "block struct<ids: array<string>, vectors: array<double>>"
    )
    return flat_map_rows(
        _join_pivots(assigned, pivot_pages, *_CELL_KEYS, "pivot"),
        generate_probes,
        schema,
        128,
    )


def _signatures(vector: str, seed: int) -> Column:
    """Compute ``PERMUTATIONS_PER_PASS`` LSH signatures, with one sign bit per random hyperplane."""

    @F.arrow_udf("array<bigint>")
    def signatures_udf(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        shape = (matrix.shape[1], PERMUTATIONS_PER_PASS * SIGNATURE_BITS)
        is_positive = matrix @ np.random.default_rng(seed).normal(size=shape) > 0
        bits = is_positive.reshape(len(matrix), PERMUTATIONS_PER_PASS, SIGNATURE_BITS)
        return to_list_array(bits @ 2 ** np.arange(SIGNATURE_BITS))

    return signatures_udf(vector)


def _blocks(profiles: DataFrame, *keys: str) -> DataFrame:
    """Pack each group's profiles into a ``block`` of flat arrays, sorted by patient."""
    members_sql = (
        "sort_array(collect_list(struct(patient_id, condition, z_scores))) AS members"
    )
    block_sql = """struct(members.patient_id AS ids, members.condition AS conditions,
                      flatten(members.z_scores) AS vectors) AS block"""
    return (
        spread(profiles, *keys)
        .groupBy(*keys)
        .agg(F.expr(members_sql))
        .selectExpr(*keys, block_sql)
    )


def _pair_with_self(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("others", F.col("block"))


def _top_k_block_matches(
    block_pairs: DataFrame, k: int, origin: Column | int = 0
) -> DataFrame:
    """Find the top ``k`` matches in ``others`` for each profile in a row's ``block``.

    Each match is tagged with the row's ``origin``.
    """

    def match_blocks(
        hand: str, origin: int, block: dict, others: dict
    ) -> Iterator[tuple]:
        phi = _unit_vectors(block) @ _unit_vectors(others).T
        scores = phi.round(DECIMALS)
        _, self_rows, self_columns = np.intersect1d(
            block["ids"], others["ids"], return_indices=True
        )
        scores[self_rows, self_columns] = -np.inf
        rows = np.arange(len(phi))
        for _ in range(k):
            # Candidates are sorted by id, so argmax breaks ties on the lowest id.
            columns = scores.argmax(axis=1)
            has_match = scores[rows, columns] > -np.inf
            probe_idx = rows[has_match]
            neighbor_idx = columns[has_match]
            neighbors = (
                others["ids"][neighbor_idx],
                others["conditions"][neighbor_idx],
                phi[probe_idx, neighbor_idx].tolist(),
            )
            yield from zip(
                block["ids"][probe_idx], repeat(hand), repeat(int(origin)), *neighbors
            )
            scores[rows, columns] = -np.inf

    schema = (
        "patient_id string, hand string, origin int, neighbor_id string, "
        "neighbor_condition string, phi double"
    )
    tagged_pairs = block_pairs.select(
        "hand", F.lit(origin).alias("origin"), "block", "others"
    )
    return flat_map_rows(tagged_pairs, match_blocks, schema)


def _unit_vectors(block: dict) -> np.ndarray:
    vectors = block["vectors"].reshape(len(block["ids"]), -1)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    sort_key = F.struct(0.0 - round_for_comparison("phi"), "neighbor_id")
    return _first(matches, UNIT_KEY, sort_key, k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def _first(df: DataFrame, keys: tuple[str, ...], sort_key: Column, n: int) -> DataFrame:
    """Return the first ``n`` rows per group with their ``rank``. Spark limits before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)

"""Test nearest-neighbor search and linked folder detection against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest

from kinerank.operators import neighbors
from kinerank.operators.duplicates import find_linked_patient_folders
from kinerank.operators.graph import connected_components
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples

PROFILES_SCHEMA = (
    "patient_id string, hand string, condition string, z_scores array<double>"
)


def generate_vectors(count, seed=0):
    """Generate noisy low-rank profile vectors, including exact duplicates and zero vectors."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, 4)) @ rng.normal(size=(4, 23)) + rng.normal(
        size=(count, 23)
    )
    matrix[: count // 10] = matrix[0]
    matrix[-2:] = 0
    return rng.permutation(matrix)


def create_profiles_df(spark, matrix, hand="Left"):
    rows = [(f"{i:05d}", hand, f"c{i}", row) for i, row in enumerate(matrix.tolist())]
    return create_local_dataframe(spark, rows, PROFILES_SCHEMA)


def compute_congruence_matrix(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors = matrix / np.where(norms > 0, norms, 1)
    phi = unit_vectors @ unit_vectors.T
    np.fill_diagonal(phi, -np.inf)
    return phi


@pytest.mark.parametrize(
    "width", [3, 23], ids=["most cells ruled out", "few cells ruled out"]
)
def test_returns_exact_neighbors_for_large_site(spark, many_partitions, width):
    matrix = generate_vectors(900)[:, :width]
    profiles_df = create_profiles_df(spark, matrix)
    folders_df = profiles_df.selectExpr("patient_id", "'one clinic' AS site_code")
    neighbors_df = neighbors.similar_patients_in_site(
        profiles_df, folders_df, block_size=32
    )
    phi = compute_congruence_matrix(matrix)
    assert collect_sorted_tuples(neighbors_df) == [
        pytest.approx(
            (
                f"{patient:05d}",
                "Left",
                rank,
                f"{neighbor:05d}",
                phi[patient, neighbor],
                f"c{neighbor}",
            )
        )
        for patient, top_neighbors in enumerate(
            np.argsort(-phi.round(9), axis=1, kind="stable")[:, :5]
        )
        for rank, neighbor in enumerate(top_neighbors, start=1)
    ]


def test_approximate_search_reaches_90_percent_recall(spark, many_partitions):
    matrix = generate_vectors(3000)
    result = neighbors.approx_similar_patients(
        create_profiles_df(spark, matrix), block_size=128
    ).toPandas()
    patient_ids = result.patient_id.astype(int)
    neighbor_ids = result.neighbor_id.astype(int)
    phi = compute_congruence_matrix(matrix)
    assert len(result.drop_duplicates(["patient_id", "neighbor_id"])) == 5 * len(matrix)
    assert result.phi.to_numpy() == pytest.approx(phi[patient_ids, neighbor_ids])
    assert (result.phi >= np.sort(phi, axis=1)[patient_ids, -5] - 1e-9).mean() >= 0.9


def test_approximate_search_stops_early_with_duplicate_profiles(spark, monkeypatch):
    original_signatures = neighbors._signatures
    seeds = []

    def signatures_spy(vector, seed):
        seeds.append(seed)
        return original_signatures(vector, seed)

    monkeypatch.setattr(neighbors, "_signatures", signatures_spy)
    matrix = generate_vectors(1500)
    matrix[:1000] = matrix[0]
    neighbors_df = neighbors.approx_similar_patients(
        create_profiles_df(spark, matrix), block_size=200
    )
    assert neighbors_df.count() == 5 * len(matrix) and len(seeds) <= 2


def test_returns_all_same_hand_neighbors_for_small_cohort(spark):
    profiles_df = create_profiles_df(spark, np.eye(3)).union(
        create_profiles_df(spark, np.eye(3)[:1], "Right")
    )
    neighbors_df = neighbors.approx_similar_patients(profiles_df).where(
        "patient_id = '00000'"
    )
    assert collect_sorted_tuples(neighbors_df) == [
        ("00000", "Left", "00001", 0, 1),
        ("00000", "Left", "00002", 0, 2),
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(400), 400)
    chains = (nodes[:300], nodes[300:399])
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[-1], nodes[-1])
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a int, b int")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_counts_direct_links_across_large_and_small_cliques(spark):
    rng = random.Random(5)
    patients = [f"p{i:03d}" for i in range(300)]
    cliques = [
        set(rng.sample(patients, size))
        for size in [120, 90, 40, 40, 17, 16, *[2, 3] * 30]
    ]
    cliques += [
        cliques[2],
        *({"hub", patient} for patient in patients[:50]),
        {"x", "y"},
    ]
    rows = [
        (file_id, len(clique), patient)
        for file_id, clique in enumerate(cliques)
        for patient in clique
    ]
    schema = "first_file_id int, n_patients int, patient_id string"
    duplicates_df = create_local_dataframe(
        spark, [*rows, *rows[:9], (-1, 1, "alone")], schema
    )
    adjacency = defaultdict(set)
    for clique in cliques:
        for patient in clique:
            adjacency[patient] |= clique - {patient}
    groups_df = find_linked_patient_folders(duplicates_df)
    expected = sorted(
        (patient, len(linked_patients))
        for patient, linked_patients in adjacency.items()
    )
    assert collect_sorted_tuples(groups_df, "patient_id", "n_linked") == expected
    assert collect_sorted_tuples(groups_df.where("group_id = 'x'")) == [
        ("x", "x", 2, 1),
        ("y", "x", 2, 1),
    ]

"""Test near-duplicate vector detection against all-pairs cosine similarity in double precision."""

import numpy as np
import pytest

from kinerank.llm.embeddings import QuantisedVectors, near_duplicate_vectors
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 2, 64, 1500])
def test_quantised_vectors_give_tight_upper_bound_on_cosine_similarity(width):
    rng = np.random.default_rng(width)
    matrix = np.vstack(
        [rng.normal(size=(150, width)), rng.standard_cauchy((150, width))]
    )
    quantised = QuantisedVectors.of(matrix)
    slack = quantised.cosine_bounds(quantised) - compute_cosine_similarities(matrix)
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and slack[:150, :150].max() < 0.04


def test_links_across_tiles_match_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6, 16))[rng.integers(6, size=500)] + rng.normal(
        0, 0.33, (500, 16)
    )
    matrix[:100] = matrix[0]
    matrix = rng.permutation(matrix * 2.0 ** rng.integers(-2, 2, (500, 1))).astype(
        np.float32
    )
    labels = rng.choice(3, 500, p=[0.8, 0.1, 0.1])
    adjacency = (compute_cosine_similarities(matrix.astype(float)) >= 0.93) & (
        labels[:, None] == labels
    )
    links = {
        i: set(np.flatnonzero(row).tolist()) - {i} for i, row in enumerate(adjacency)
    }
    component_ids = corpus.find_connected_components(links)
    vectors = create_local_dataframe(
        spark, zip(range(500), matrix.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    actual = near_duplicate_vectors(vectors, threshold=0.93, chunk_vectors=60)
    assert collect_sorted_tuples(actual) == [
        (i, len(links[i]), component_ids[i], component_ids[i] == i) for i in links
    ]


def test_prunes_distant_clusters_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(1)
    n_vectors = 4000
    chunk_size = 50
    centres = rng.normal(size=(20, 48))[rng.integers(20, size=n_vectors)]
    matrix = (centres + rng.normal(0, 0.33, (n_vectors, 48))).astype(np.float32)
    n_links = (compute_cosine_similarities(matrix.astype(float)) >= 0.93).sum(
        axis=1
    ) - 1
    vectors = create_local_dataframe(
        spark, zip(range(n_vectors), matrix.tolist(), [0] * n_vectors), VECTORS_SCHEMA
    )
    tile_row_counts = corpus.track_tile_row_counts(monkeypatch)
    actual = near_duplicate_vectors(vectors, threshold=0.93, chunk_vectors=chunk_size)
    assert (
        collect_sorted_tuples(actual, "vec_id", "n_links") == list(enumerate(n_links))
        and n_links.mean() > 5
    )
    assert tile_row_counts[0] < n_vectors * (n_vectors / chunk_size) / 3


def test_similarity_threshold_is_inclusive(spark):
    vectors = create_local_dataframe(
        spark, [(0, [1, 0], 0), (1, [4, 3], 0), (2, [4, -3.00001], 0)], VECTORS_SCHEMA
    )
    actual = near_duplicate_vectors(vectors, threshold=0.8)
    assert collect_sorted_tuples(actual, "component_id") == [(0,), (0,), (2,)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors, start=10)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 0)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1e-30, 0.0], 0),
        (1, [3e38, 0.0], 0),
        (1, [3e38, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    actual = near_duplicate_vectors(
        corpus.with_clashing_columns(
            create_local_dataframe(spark, rows, VECTORS_SCHEMA)
        )
    )
    expected_linked = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert collect_sorted_tuples(actual) == [
        *expected_linked,
        *expected_singletons,
        (None, 0, None, True),
    ]

"""Test the prefix-tree Jaccard join against brute-force pairwise set comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinerank.llm import prefix_tree
from kinerank.llm.jaccard import drop_near_duplicates, jaccard_join
from kinerank.llm.support.arrays import lengths_to_offsets
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def build_shingles(text, n_words):
    words = corpus.split((text or "").encode().lower().decode())
    starts = range(max(len(words) - n_words, 0) + 1) if words else ()
    return {tuple(words[start : start + n_words]) for start in starts}


def to_token_sets(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.array([token for tokens in sets for token in sorted(tokens)])
    return prefix_tree.TokenSets(tokens, lengths_to_offsets(sizes), sizes)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True), st.sampled_from([4, 12, 300]), st.integers(1, 10)
)
def test_trie_finds_exactly_the_similar_candidate_pairs(
    rng, n_tokens, threshold_tenths
):
    def perturb(base_set):
        return base_set ^ set(
            rng.choices(range(n_tokens), k=rng.randrange(n_tokens // 4 + 1))
        ) or {0}

    base_sets = [set(rng.choices(range(n_tokens), k=n_tokens)) for _ in range(3)]
    indexed_sets, probe_sets = (
        [perturb(rng.choice(base_sets)) for _ in range(rng.randint(1, 12))]
        for _ in "ab"
    )
    candidate_mask = np.array(
        [[rng.random() < 0.8 for _ in probe_sets] for _ in indexed_sets]
    )
    threshold = Fraction(threshold_tenths, 10)
    expected = [
        [are_similar(left, right, threshold) for right in probe_sets]
        for left in indexed_sets
    ]
    actual = prefix_tree.similar_pairs(
        to_token_sets(indexed_sets),
        to_token_sets(probe_sets),
        candidate_mask,
        threshold,
    )
    assert (actual == candidate_mask & expected).all()


@pytest.mark.parametrize("n_words, threshold", [(5, "0.8"), (2, "0.5")])
def test_links_and_components_match_brute_force(spark, n_words, threshold):
    rng = random.Random(1)
    base_text, shared_prefix, long_text = (
        corpus.generate_text(rng, n) for n in (120, 90, 30_000)
    )
    edit_chain = [corpus.generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(corpus.apply_random_edits(rng, edit_chain[-1], 2))
    numbered_words = [f"w{n}" for n in range(14)]
    texts = [
        *(
            corpus.apply_random_edits(rng, base_text, rng.randrange(5))
            for _ in range(120)
        ),
        *(
            f"{shared_prefix} {corpus.generate_text(rng, rng.randrange(1, 30))}"
            for _ in range(60)
        ),
        *(corpus.generate_text(rng, rng.randrange(1, 40)) for _ in range(60)),
        *(" ".join(numbered_words[:n]) for n in (11, 12, 14)),
        *edit_chain,
        *[
            long_text,
            corpus.apply_random_edits(rng, long_text, 50),
            "A b",
            "a\nB",
            "É",
            "é",
            "echo " * 9,
            "echo " * 5,
        ],
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    shingle_sets = [build_shingles(text, n_words) for text in texts]
    links = {i: set() for i in range(len(shingle_sets))}
    for i, j in zip(*np.triu_indices(len(shingle_sets), 1)):
        if are_similar(shingle_sets[i], shingle_sets[j], Fraction(threshold)):
            links[i].add(j)
            links[j].add(i)
    component_ids = corpus.find_connected_components(links)
    small_chunk_options = {"block_bytes": 50_000, "chunk_shingles": 15_000}
    documents = corpus.create_documents_df(spark, texts)
    joined = jaccard_join(documents, n_words, float(threshold), **small_chunk_options)
    assert collect_sorted_tuples(joined) == [
        (i, len(shingle_sets[i]), component_ids[i], len(links[i])) for i in links
    ]
    components = jaccard_join(
        documents, n_words, float(threshold), count_links=False, **small_chunk_options
    )
    assert collect_sorted_tuples(components) == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in links
    ]


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_join_cost_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch, size):
    words = [f"w{n}" for n in range(300)]
    near_duplicates = [
        [*words[: n % 300], f"new{n}", *words[n % 300 + 1 :]] for n in range(size)
    ]
    texts = [
        " ".join(text)
        for text in [*near_duplicates, words[:245], words[:205], words[:100]]
    ]
    shingle_sets = [build_shingles(text, 5) for text in texts]
    n_links = np.array([size - 1] * size + [0] * 3)
    for outlier_id in range(size, size + 3):
        is_linked = [
            are_similar(shingle_sets[outlier_id], other, Fraction(4, 5))
            for other in shingle_sets[:outlier_id]
        ]
        n_links[: outlier_id + 1] += [*is_linked, sum(is_linked)]
    tile_row_counts = corpus.track_tile_row_counts(monkeypatch)
    joined = jaccard_join(
        corpus.create_documents_df(spark, texts), chunk_shingles=100_000
    )
    _, _, component_ids, actual_n_links = zip(*collect_sorted_tuples(joined))
    assert (
        component_ids == (*[0] * (size + 2), size + 2)
        and list(actual_n_links) == n_links.tolist()
    )
    assert tile_row_counts[0] < 6 * size


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (8, None),
        (9, None),
        (1, "c"),
    ]
    documents = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id int, text string")
    )
    deduplicated = drop_near_duplicates(documents).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [None, 1, 3, 8, 9]
    assert corpus.preserves_clashing_columns(deduplicated)

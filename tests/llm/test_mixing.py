"""Test that source mixing meets its token targets and yields consistent blocks, texts and counts."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from kinerank.llm import mixing
from kinerank.llm.mixing import SHARDS_PER_RUN, draw_counts, mix_sources, permute
from kinerank.llm.queries import cycling_weights
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus

SIZES = {"hot": 9000, "mid": 900, None: 90, "tiny": 10, "blank": 0, "unweighed": 1000}
WEIGHTS = [("hot", 1), ("mid", 1), (None, 2), ("tiny", 3), ("blank", 1), ("absent", 5)]
# The three small sources hit the epoch cap; the large one fills the rest of the 11,000-word budget.
TARGETS = {"hot": 8000, "mid": 2700, None: 270, "tiny": 30, "blank": 0, "unweighed": 0}
PACKING_OPTIONS = {"block_tokens": 16, "shard_blocks": 8}


@pytest.fixture(scope="module")
def rows():
    """Build documents in which each word encodes its document ID and position."""
    rng, doc_rows = random.Random(0), []
    for source, size in SIZES.items():
        split_points = sorted(rng.choices(range(size + 1), k=12))
        for length in np.diff([0, *split_points, size]):
            words = (
                f"{len(doc_rows)}:{n}" + rng.choice([" ", "\n", " \t"])
                for n in range(length)
            )
            doc_rows.append((len(doc_rows), " " + "".join(words), None, source))
    return [*doc_rows, (len(doc_rows), None, None, "hot")]


@pytest.fixture(scope="module")
def weights(spark):
    return create_local_dataframe(spark, WEIGHTS, "source string, weight int")


@pytest.fixture(scope="module")
def mixture(spark, rows, weights):
    documents = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    return mix_sources(documents, weights, **PACKING_OPTIONS)


@pytest.fixture(scope="module")
def usage(mixture):
    return sorted(mixture.usage().collect())


def test_each_source_meets_its_capped_target(usage, rows):
    assert [row["size"] for row in usage] == [len(corpus.split(row[1])) for row in rows]
    for source, target in TARGETS.items():
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (SIZES[source], target)
        }
        assert sum(row.taken for row in source_rows) == target
        assert all(
            row.taken <= row["size"] * (1 if source == "hot" else 3)
            for row in source_rows
        )


def test_shards_contain_whole_blocks_of_sampled_tokens(mixture, usage):
    blocks = mixture.blocks().collect()
    word_counts = Counter(word.strip() for block in blocks for word in block.tokens)
    tokens_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert tokens_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert set(word_counts.values()) == {1, 3}
    assert sum(len(block.tokens) != 16 for block in blocks) == 3 * 3
    blocks_per_shard = Counter(block.shard for block in blocks)
    assert len(blocks_per_shard) > mixing.SHARDS_PER_RUN and set(
        blocks_per_shard.values()
    ) <= {7, 8, 9}
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)


def test_padded_blocks_have_fixed_length(mixture):
    blocks = mixture.blocks(pad="<pad>").collect()
    assert {len(block.tokens) for block in blocks} == {16}
    assert sum(16 - block.tokens.count("<pad>") for block in blocks) == sum(
        TARGETS.values()
    )


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(1)
    sizes = {f"s{n:02}": round(1.3 ** rng.randrange(30)) for n in range(40)}
    uncapped_weights = {source: n % 3 + 1 for n, source in enumerate(sizes)}
    targets = {}
    while uncapped_weights:
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            name
            for name, weight in uncapped_weights.items()
            if weight * tokens_per_weight > 3 * sizes[name]
        ]
        for source in capped or list(uncapped_weights):
            targets[source] = min(
                uncapped_weights.pop(source) * tokens_per_weight, 3 * sizes[source]
            )
    rows = [(None, "word " * size, None, source) for source, size in sizes.items()]
    documents = create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    actual = (
        mix_sources(documents, cycling_weights(documents), **PACKING_OPTIONS)
        .usage()
        .collect()
    )
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert {row.source: row.taken for row in actual} == pytest.approx(targets, abs=0.5)


def test_usage_counts_only_tokens_packed_into_blocks(mixture, usage):
    dropped_id = max(usage, key=lambda row: row.taken).doc_id
    filtered_mixture = replace(
        mixture, documents=mixture.documents.filter(f"doc_id != {dropped_id}")
    )
    expected = [
        (row.doc_id, 0 if row.doc_id == dropped_id else row.taken) for row in usage
    ]
    assert (
        collect_sorted_tuples(filtered_mixture.usage(), "doc_id", "taken") == expected
    )


def test_blocks_preserve_edge_case_tokens(spark):
    # These malformed texts are synthetic.
    texts = [text for text in corpus.EDGE_CASE_TEXTS if corpus.split(text)] + [
        '"a", \\n null ] \\u00'
    ]
    rows = [(n, text, None, str(n)) for n, text in enumerate(texts)]
    documents = create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    blocks = (
        mix_sources(documents, cycling_weights(documents), max_epochs=1)
        .blocks()
        .collect()
    )
    assert sorted("".join(block.tokens) for block in blocks) == sorted(texts)


def test_sampled_texts_match_usage_counts(mixture, usage, rows):
    text_rows = mixture.texts().collect()
    assert corpus.preserves_clashing_columns(text_rows)
    for row in usage:
        doc_texts = [
            text_row.text for text_row in text_rows if text_row.doc_id == row.doc_id
        ]
        assert sum(len(corpus.split(text)) for text in doc_texts) == row.taken
        if row.taken and row.taken % row["size"] == 0:
            assert set(doc_texts) == {rows[row.doc_id][1]}


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rows, weights, usage, many_partitions
):
    shuffled = create_local_dataframe(
        spark, rows[::-1], corpus.DOCUMENTS_SCHEMA
    ).repartition(5)
    assert (
        sorted(mix_sources(shuffled, weights, **PACKING_OPTIONS).usage().collect())
        == usage
    )
    assert (
        sorted(
            mix_sources(shuffled, weights, seed=1, **PACKING_OPTIONS).usage().collect()
        )
        != usage
    )


def test_duplicate_rows_and_null_ids_are_treated_as_regular_documents(spark):
    rows = [(None, "word " * 100_000, None, "z"), (2, "c", None, None)]
    rows += [(1, "a b", None, "é")] * 2
    documents = create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    weights = cycling_weights(documents)
    assert collect_sorted_tuples(weights) == [("z", 1), ("é", 2), (None, 3)]
    mixture = mix_sources(documents, weights)
    assert collect_sorted_tuples(mixture.usage(), "doc_id", "taken") == [
        (1, 6),
        (1, 6),
        (2, 3),
        (None, 99_990),
    ]
    assert (
        collect_sorted_tuples(mixture.texts().filter("doc_id = 1"), "text")
        == [("a b",)] * 6
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_each_key_yields_valid_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    permutations = [
        permute(indices, sizes, np.full(size, key, "u8")) for key in (0, 99)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 17 or (permutations[0] == permutations[1]).mean() < 0.3


def test_shard_counts_are_multinomial_and_capped_by_remaining_blocks():
    rng = np.random.default_rng(0)
    counts = np.array(
        [draw_counts(rng, 100, np.array([7000, 3000])) for _ in range(3000)]
    )
    assert (counts[:, 0].mean(), counts[:, 0].var()) == pytest.approx(
        (70, 21), rel=0.08
    )
    assert draw_counts(rng, 10, np.array([1, 0, 9])).tolist() == [1, 0, 9]


def test_sources_with_fewer_blocks_than_runs_meet_their_targets(spark):
    documents = spark.range(300).selectExpr(
        "id AS doc_id",
        "string(id) AS source",
        "repeat('word ', int(id % 40) + 1) AS text",
    )
    weights = documents.selectExpr("source", "doc_id % 50 + 1 AS weight")
    mixture = mix_sources(documents, weights, block_tokens=2, shard_blocks=4)
    assert mixture.slots.select("shard").distinct().count() > 10 * SHARDS_PER_RUN
    assert mixture.usage().filter("taken != round(target)").isEmpty()

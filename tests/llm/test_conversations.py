"""Test the prefix trie against a pure-Python reference. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from kinerank.llm.conversations import prefix_trie
from kinerank.llm.count_min import MAX_COUNTERS, CountMinSketch
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build_conversation_paths(rows, turnless=()):
    paths = {conv_id: () for conv_id in turnless}
    turns = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        turn for turn in turns if turn[0] is not None
    ):
        paths[conv_id] = (*paths.get(conv_id, ()), (role, text))
    return paths


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_subtree_rows(paths, conv_ids, depth=0, parent_id=None):
    """Return the expected node rows of a subtree in post-order (root last)."""
    children = {}
    for conv_id in conv_ids:
        if len(paths[conv_id]) > depth:
            children.setdefault(paths[conv_id][depth], []).append(conv_id)
    subtrees = [
        build_subtree_rows(paths, child, depth + 1, min(conv_ids))
        for child in children.values()
    ]
    text_bytes = len(paths[conv_ids[0]][depth - 1][1].encode()) if depth else 0
    root_row = (
        *(min(conv_ids), depth, parent_id, len(conv_ids), len(children)),
        sum(rows[-1][5] for rows in subtrees) or 1,
        sum(rows[-1][6] for rows in subtrees) + (len(conv_ids) - 1) * text_bytes,
        digest(conv_id for conv_id in conv_ids if len(paths[conv_id]) == depth),
    )
    return [row for rows in subtrees for row in rows] + [root_row]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["hi", "hi", "hi", "é😀", None, "", "ab"]
    rows = [
        (conv_id, turn, rng.choice(["user"] * 6 + [None, ""]), rng.choice(texts))
        for conv_id in rng.sample(range(-9_000, 9_000), 300)
        for turn in rng.choices(
            [None, -5_000, 0, 1, 2, 5_000, 2**62], k=rng.randint(1, 7)
        )
    ]
    duplicates = [(conv_id, 0, "a", "b") for conv_id in range(10_000, 30_000, 130)]
    long_texts = [
        (2**62 + n, 0, "", "x" * 300_000 + suffix) for n, suffix in enumerate("aab")
    ]
    return (
        rows
        + rows[:20]
        + duplicates
        + long_texts
        + [(None, 0, "user", "hi"), (9_001, 0, "", "ab")]
    )


@pytest.mark.parametrize("max_counters", [MAX_COUNTERS, 2_000, 1])
def test_nodes_match_brute_force_at_any_sketch_saturation(spark, rows, max_counters):
    turns = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, TURNS_SCHEMA)
    )
    turns = turns.selectExpr("*", "0 AS depth", "0 AS segment", "0 AS node")
    conversations = create_local_dataframe(
        spark, [(9_500,), (9_500,), (9_001,), (None,)], "conv_id bigint"
    )
    paths = build_conversation_paths(rows, turnless=[9_500])
    actual = prefix_trie(turns, conversations, max_counters).nodes()
    assert collect_sorted_tuples(actual) == sorted(
        build_subtree_rows(paths, list(paths)), key=lambda row: row[:2]
    )


def test_duplicate_and_prefix_conversations_are_redundant(spark, rows):
    paths = build_conversation_paths(rows)
    expected = []
    for conv_id, path in sorted(paths.items()):
        matching_ids = [
            other_id for other_id in paths if paths[other_id][: len(path)] == path
        ]
        is_redundant = min(matching_ids) < conv_id or any(
            paths[other_id] != path for other_id in matching_ids
        )
        expected.append((conv_id, len(path), min(matching_ids), is_redundant))
    assert (
        collect_sorted_tuples(
            prefix_trie(create_local_dataframe(spark, rows, TURNS_SCHEMA)).endings()
        )
        == expected
    )


def test_long_conversations_span_segments_and_unique_suffixes_stay_local(spark):
    n_turns, n_shared = 30_000, 9_000
    turns = spark.range(2 * n_turns).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 * (conv_id + 1) AS turn",
        "'user' AS role",
        f"IF(id DIV 2 < {n_shared}, 'abc', string(id)) AS text",
    )
    trie = prefix_trie(turns)
    nodes = trie.nodes().toPandas().set_index(["conv_id", "depth"])
    assert len(nodes) == 1 + 2 * n_turns - n_shared and nodes.index.is_unique
    assert list(nodes.loc[0, 0][["n_leaves", "saved_tokens"]]) == [2, 3 * n_shared]
    assert list(nodes.loc[0, n_shared][["n_children", "saved_tokens"]]) == [2, 3]
    assert nodes.parent_conv_id[1, n_shared + 1] == 0
    assert nodes.ends_sha256[1, n_turns] == digest([1])
    n_false_positives = trie.prefixes.where(f"may_share AND depth > {n_shared}").count()
    assert n_false_positives < 0.02 * 2 * (n_turns - n_shared)


@pytest.mark.parametrize(
    "given", [[], [(4, 0, "user", "hi")]], ids=["no turn", "one turn"]
)
def test_handles_empty_input_and_single_conversation(spark, given):
    expected = (
        build_subtree_rows(build_conversation_paths(given), [4])[::-1] if given else []
    )
    assert (
        collect_sorted_tuples(
            prefix_trie(create_local_dataframe(spark, given, TURNS_SCHEMA)).nodes()
        )
        == expected
    )


def test_sketch_has_no_false_negatives_for_repeated_hashes(spark):
    hashes = spark.range(60_000, numPartitions=3).selectExpr(
        "IF(id < 20000, -1, id % 30000)"
    )
    may_repeat = CountMinSketch.of(hashes).may_repeat(np.arange(-1, 30_000))
    assert may_repeat[0] and may_repeat[20_001:].all()
    assert may_repeat[1:20_001].mean() < 0.02

"""Tests for substring deduplication against a brute-force reference that stores every window."""

import random
from collections import Counter

import pytest

from kinerank.llm.substrings import remove_repeats, repeat_lengths
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, split


def deduplicate_substrings_reference(texts, window):
    seen = set()
    for words in map(split, texts):
        covered = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                covered.update(range(start, start + window))
            seen.add(ngram)
        yield [word for index, word in enumerate(words) if index not in covered]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    passages = [corpus.generate_text(rng, n) for n in (6, 7, 19, 20, 21, 39, 60, 200)]
    samples = [
        " ".join(
            rng.choice([*passages, corpus.generate_text(rng, 9)])
            for _ in range(rng.randrange(4))
        )
        for _ in range(80)
    ]
    samples += [corpus.apply_random_edits(rng, passages[-1], 4) for _ in range(10)]
    samples += ["echo " * 50, "a b " * 15, " ".join(rng.choices("ab", k=3000))]
    samples += [corpus.generate_text(rng, 60_000), *corpus.EDGE_CASE_TEXTS * 2]
    return rng.sample(samples, len(samples))


@pytest.mark.parametrize("window, first_level", [(20, 5), (7, 1), (1, 5)])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, texts, window, first_level
):
    documents = create_documents_df(spark, texts).repartition(3)
    rows = sorted(
        remove_repeats(documents, window, first_level, block_bytes=20_000).collect()
    )
    assert [split(row.text) for row in rows] == list(
        deduplicate_substrings_reference(texts, window)
    )
    for row, words in zip(rows, map(split, texts)):
        removed = {index for start, end in row.removed for index in range(start, end)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split(row.text) == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


def test_handles_null_and_duplicate_ids_whitespace_and_extra_columns(spark):
    rows = [(None, "a b c"), (7, "x\ta b\n\ny "), (-1, " a  b"), (9, "p q"), (9, "p q")]
    documents = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id int, text string")
    )
    deduped = remove_repeats(documents.selectExpr("*", "0 AS n_words"), 2)
    collected = deduped.collect()
    assert Counter((row.doc_id, row.text, row.n_words) for row in collected) == Counter(
        [(-1, " a  b", 2), (7, "x\ty ", 4), (9, "p q", 2), (9, "", 2), (None, "c", 3)]
    )
    assert corpus.preserves_clashing_columns(collected)


def test_all_levels_reuse_one_text_shuffle(spark, capsys):
    deduped = remove_repeats(
        spark.range(9).selectExpr("id AS doc_id", "repeat('a ', 30) AS text"), 20
    )
    deduped.collect()
    deduped.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("Range (") == 1 and final_plan.count("ReusedExchange") == 3


def test_window_doubles_until_no_candidates_remain(spark):
    passage = " ".join(f"w{n}" for n in range(21))
    documents = create_documents_df(
        spark, [passage, f"x {passage}", passage[:38], "alone", None]
    )
    expected = [(0, 10, 12), (0, 20, 2), (1, 10, 12), (1, 20, 2), (2, 10, 3)]
    assert collect_sorted_tuples(repeat_lengths(documents)) == expected

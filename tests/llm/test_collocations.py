"""Test frequent phrase counts and collocation scores against a plain-Python reference."""

import random
import re
from collections import Counter

import pytest

from kinerank.llm import collocations as scoring
from kinerank.llm.collocations import collocations
from kinerank.llm.phrases import frequent_phrases
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


def count_frequent_phrases(rows, min_count, max_words=5):
    """Count frequent phrases per language. The empty phrase maps to the total word count."""
    phrase_counts, word_totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            word_totals[lang or "und", ()] += len(words)
            for n_words in range(1, max_words + 1):
                starts = range(len(words) - n_words + 1)
                phrase_counts.update(
                    (lang or "und", words[start : start + n_words]) for start in starts
                )
    return {
        key: count for key, count in phrase_counts.items() if count >= min_count
    } | dict(word_totals)


def ranked(phrase_counts, top_k, coverage_percent):
    def is_subsumed(lang, words):
        return any(
            other_lang == lang
            and other_words != words
            and 100 * count >= coverage_percent * phrase_counts[lang, words]
            and any(
                other_words[start : start + len(words)] == words
                for start in range(len(other_words))
            )
            for (other_lang, other_words), count in phrase_counts.items()
        )

    scored_by_lang = {}
    for (lang, words), joint_count in phrase_counts.items():
        if len(words) > 1 and not is_subsumed(lang, words):
            total_words = phrase_counts[lang, ()]
            split_points = range(1, len(words))
            split_counts = [
                (phrase_counts[lang, words[:k]], phrase_counts[lang, words[k:]])
                for k in split_points
            ]
            left_count, right_count = min(
                split_counts,
                key=lambda pair: 1000
                * joint_count
                * total_words
                // (pair[0] * pair[1]),
            )
            row = (
                " ".join(words),
                joint_count,
                left_count,
                right_count,
                total_words,
                1000 * joint_count * total_words // (left_count * right_count),
            )
            scored_by_lang.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, rows in sorted(scored_by_lang.items())
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top_k
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    langs = ["ka", "ka", "zü", "und", None]
    texts = [
        (corpus.generate_text(rng, 150, rng.choice(langs[1:3])), rng.choice(langs))
        for _ in range(90)
    ]
    texts += [
        ("New\tYork CITY; É é, ha ha ha ha\x0bha ～ 😀", lang) for lang in langs * 8
    ]
    texts += [("～ x! 😀 y? york city", "ka")] * 9 + [
        (text, "ka") for text in corpus.EDGE_CASE_TEXTS * 9
    ]
    rows = [(doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(texts)]
    return (
        rows
        + rows[:5]
        + [(None, "new york " * 3_000, "ka", None), (7, None, "mute", None)]
    )


@pytest.mark.parametrize(
    "min_count, shard_bytes", [(9, 1 << 20), (30, 1 << 20), (9, 6_000)]
)
def test_phrase_counts_are_exact_at_any_local_support_threshold(
    spark, rows, min_count, shard_bytes
):
    documents_df = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    phrases_df = frequent_phrases(documents_df, min_count, shard_bytes=shard_bytes)
    assert collect_sorted_tuples(phrases_df) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_frequent_phrases(rows, min_count).items()
    )


def test_finds_frequent_phrase_with_low_count_per_shard(spark):
    texts = ["just enough"] * 64 + ["one short"] * 63
    rows = [(doc_id, text, "en", None) for doc_id, text in enumerate(texts)]
    phrases_df = frequent_phrases(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA), min_count=64
    )
    assert collect_sorted_tuples(
        phrases_df.filter("n_words = 2"), "phrase", "count"
    ) == [("just enough", 64)]


def test_counts_phrases_in_very_long_text_without_truncation(spark):
    rows = [(1, "a b " * 1_000_000 + ". the end" * 100, None, None)]
    phrases_df = frequent_phrases(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA), max_words=2
    )
    bigrams = collect_sorted_tuples(phrases_df.filter("n_words = 2"), "phrase", "count")
    assert bigrams == [("a b", 1_000_000), ("b a", 999_999), ("the end", 100)]


@pytest.mark.parametrize("top, percent", [(2000, 100), (7, 60)])
def test_collocations_match_brute_force(spark, rows, top, percent):
    documents_df = create_local_dataframe(
        spark, rows, corpus.DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 AS rank", "2 AS a")
    collocations_df = collocations(documents_df, top, percent, min_count=4)
    assert collect_sorted_tuples(collocations_df) == ranked(
        count_frequent_phrases(rows, 4), top, percent
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 2**53 + 1
    joint_count = 2**45 + 3
    left_count = 2**46 + 1
    right_count = 2**47 - 1
    # Synthetic counts whose products overflow 64 bits.
    phrase_counts = [
        ("", 0, total_words),
        ("a", 1, left_count),
        ("b", 1, right_count),
        ("a b", 2, joint_count),
    ]
    phrases_df = create_local_dataframe(
        spark, phrase_counts, "phrase string, n_words bigint, count bigint"
    )
    monkeypatch.setattr(
        scoring, "frequent_phrases", lambda df: df.selectExpr("*", "'x' lang")
    )
    assert collect_sorted_tuples(collocations(phrases_df), "score") == [
        (1000 * joint_count * total_words // (left_count * right_count),)
    ]


def test_empty_input_returns_no_collocations(spark):
    assert (
        collocations(
            create_local_dataframe(spark, [], corpus.DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )

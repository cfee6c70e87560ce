"""Test language identification accuracy and calibration on held-out data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from kinerank.llm.language import LanguageModel, train_language_model
from kinerank.llm.support.arrays import hash_pairs
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus


def create_labelled_documents(spark, seed, n_documents):
    """Create documents of varying length, assigning a random language label to one in twenty."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_documents):
        lang = rng.choices(list(corpus.SYLLABLES), [6, 3, 1])[0]
        text = corpus.generate_text(rng, rng.choice([1, 3, 30, 100]), lang)
        label = lang if doc_id % 20 else rng.choice(list(corpus.SYLLABLES))
        rows.append((doc_id, text, label, None))
    rows += [
        (None, text, lang, None)
        for text in corpus.EDGE_CASE_TEXTS
        for lang in ("ka", None)
    ]
    return create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus.with_clashing_columns(create_labelled_documents(spark, 0, 1500))
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions = model.predict(
        create_labelled_documents(spark, 1, 1500).where("doc_id IS NOT NULL")
    ).toPandas()
    is_correct = predictions.lang_pred == predictions.lang
    assert is_correct[predictions.doc_id % 20 > 0].mean() > 0.99
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert predictions.rejected.mean() < 0.02


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "12 + 3 ☃",
        "Это совсем другой язык, его никто не учил",
        "这是另一种没有学过的语言",
    ]
    mixed_language_text = (
        corpus.generate_text(rng, 5_000, "ka")
        + " "
        + corpus.generate_text(rng, 300_000, "lo")
    )
    documents = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, [*texts, mixed_language_text])
    )
    rows = sorted(model.predict(documents).collect())
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.rejected for row in rows] == [True] * 5 + [False]
    assert {row.lang_pred for row in rows[3:]} <= set(corpus.SYLLABLES)
    assert rows[-1].lang_pred == "lo"
    assert corpus.preserves_clashing_columns(rows)


def test_training_ignores_row_order_and_duplicate_rows(spark, model):
    documents = create_labelled_documents(spark, 0, 1500)
    retrained = train_language_model(documents.union(documents).repartition(5))
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.sharpness == model.sharpness
    )


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("ka", "ka")])
def test_trains_on_single_labelled_or_unlabelled_document(spark, lang, expected):
    documents = create_local_dataframe(
        spark, [(1, "kata nira", lang, None)], corpus.DOCUMENTS_SCHEMA
    )
    predictions = train_language_model(documents, steps=100).predict(documents)
    assert collect_sorted_tuples(predictions, "lang_pred", "rejected") == [
        (expected, lang is None)
    ]


def hash_char_ngrams(text):
    """Return hash buckets for the character 1- to 4-grams of each space-padded word."""
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for size in range(1, 5):
            for start in range(len(word) + 3 - size):
                ngram_hash = np.zeros(1, np.uint64)
                ngram = f" {word} "[start : start + size]
                for character in ngram:
                    ngram_hash = hash_pairs(ngram_hash, ord(character))
                buckets += [int(ngram_hash[0]) >> 46] * (ngram != " ")
    return buckets


def test_logits_match_mean_embedding_reference(model):
    rng = random.Random(3)
    texts = [corpus.generate_text(rng, 20, lang) for lang in corpus.SYLLABLES] + [
        "É-a 4b's"
    ]
    mean_embeddings = [
        model.embeddings[:, hash_char_ngrams(text)].mean(axis=1) for text in texts
    ]
    expected = [embedding @ model.weights for embedding in mean_embeddings]
    assert model.logits(pa.array(texts))[0] == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_training_uses_every_word_of_long_texts(spark):
    rng = random.Random(4)
    words_by_lang = {
        lang: [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))
            for _ in range(1_500)
        ]
        for lang in ("first", "second")
    }
    rows = [
        (None, " ".join(words), lang, None) for lang, words in words_by_lang.items()
    ]
    model = train_language_model(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    for lang_index, words in enumerate(words_by_lang.values()):
        assert (
            model.logits(pa.array(words))[0][:, :2].argmax(axis=1) == lang_index
        ).mean() > 0.95


def test_ties_resolve_to_first_language(spark):
    uniform_model = LanguageModel(("aa", "bb"), np.zeros((1, 1 << 18)), np.ones((1, 3)))
    predictions = uniform_model.predict(
        corpus.create_documents_df(spark, ["word"]), score="chance"
    )
    assert collect_sorted_tuples(predictions, "lang_pred", "chance") == [
        ("aa", pytest.approx(1 / 3))
    ]

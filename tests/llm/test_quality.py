"""Test the accuracy of the additive model and quality scores on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kinerank.llm import quality
from kinerank.llm.additive import fit_additive_model
from kinerank.tasks import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import corpus

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " #% "),
    lambda text: text + " buy now" * len(text),
    lambda text: text.replace("a", "4").replace("i", "1").replace("u", "0"),
]


def test_learning_xor_requires_pairwise_interactions():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.normal(size=(2, 4000, 5))

    def compute_labels(features):
        return (features[:, 1] > 0) != (features[:, 3] > 0)

    main_effects, pairwise = (
        fit_additive_model(x_train, compute_labels(x_train) * 1.0, n_pairs)
        for n_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert (
        (main_effects.probabilities(x_test) > 0.5) == compute_labels(x_test)
    ).mean() < 0.55
    assert (
        (pairwise.probabilities(x_test) > 0.5) == compute_labels(x_test)
    ).mean() > 0.95


def test_probabilities_match_sigmoid_of_summed_table_lookups():
    rng = np.random.default_rng(2)
    features = rng.integers(6, size=(300, 4)).astype(float)
    model = fit_additive_model(features, (features[:, 0] * features[:, 1] > 6) * 1.0, 2)
    for row, probability in zip(features, model.probabilities(features)):
        log_odds = model.intercept
        for term in model.terms:
            bins = (sum(edges < row[i]) for i, edges in zip(term.features, term.edges))
            log_odds += term.table[tuple(bins)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_model_recovers_nonlinear_shape_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probabilities = 1 / (1 + np.exp(features[:, 0] ** 2 - 1.5))
    model = fit_additive_model(
        features, (rng.random(len(features)) < true_probabilities) * 1.0
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.03


def test_features_match_hand_computed_values():
    features, *blank_features = quality.compute_quality_features(
        pa.array(["Go go go.\n\nÉTÉ 42 # go go", None, "", " \n"])
    )
    expected = {
        "word_length": 17 / 8,
        "line_words": 4,
        "upper_share": 2 / 17,
        "digit_share": 2 / 17,
        "symbol_share": 1 / 17,
        "letterless_word_share": 2 / 8,
        "finished_line_share": 1 / 2,
        "top_word_share": 2 / 8,
        "doubled_word_share": 1 / 8,
    }
    actual = dict(zip(quality.FEATURES, features))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (
        not np.any(blank_features)
        and not quality.compute_quality_features(pa.array([None], pa.string())).any()
    )


def test_scores_separate_clean_from_corrupted_held_out_texts(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        text, is_clean = (
            corpus.generate_text(rng, rng.randint(20, 200)),
            rng.random() < 0.7,
        )
        rows.append(
            (
                doc_id,
                text if is_clean else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_clean),
            )
        )
    rows += [(1000, corpus.generate_text(rng, 300_000), 1)]
    rows += [(-1, text, None) for text in corpus.EDGE_CASE_TEXTS * 2]
    documents = create_local_dataframe(
        spark, rows, "doc_id int, text string, quality int"
    )
    features_df = quality.with_quality_features(corpus.with_clashing_columns(documents))
    model = quality.train_quality_model(
        features_df.filter("doc_id < 600"), max_examples=400
    )
    scored = quality.with_quality_scores(features_df, model).collect()
    held_out = [row for row in scored if row.doc_id >= 600]
    assert np.mean([(row.score >= 0.7) == row.quality for row in held_out]) > 0.97
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert corpus.preserves_clashing_columns(scored)


def test_scores_default_to_one_half_without_labels(spark):
    documents = corpus.create_documents_df(spark, ["a"]).selectExpr(
        "*", "int(NULL) AS quality"
    )
    features_df = quality.with_quality_features(documents)
    scored = quality.with_quality_scores(
        features_df, quality.train_quality_model(features_df)
    )
    assert collect_sorted_tuples(scored, "score") == [(0.5,)]

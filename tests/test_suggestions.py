"""Test setting suggestions against a pandas reference model and check held-out accuracy."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinerank.models import suggestions
from kinerank.models.suggestions import suggest_untried_settings
from kinerank.queries import QUERIES
from kinerank.tasks import create_local_dataframe
from tests.helpers import assert_same_rows, label, collect_sorted_tuples

UNIT_KEYS = ["patient_id", "hand"]
RANKING_SCHEMA = "patient_id string, hand string, condition string, score double"


@pytest.fixture(scope="module")
def ranking(spark):
    """Return synthetic scores that increase with program number and vary by patient."""
    rng = np.random.default_rng(0)
    rows = [
        (
            f"p{patient}",
            hand,
            label(f"Pr{program}"),
            program / 4 + patient % 3 + rng.normal() / 4,
        )
        for patient in range(40)
        for hand in ("Left", "Right")
        for program in rng.choice(9, rng.integers(1, 10), replace=False).tolist()
    ]
    return create_local_dataframe(spark, rows, RANKING_SCHEMA)


def fit_reference_model(train_pdf: pd.DataFrame):
    """Fit the model in pandas for off-medication scores and return a per-row predictor."""

    def compute_shrunk_mean(values, keys, prior_weight, prior_mean=0.0):
        groups = values.groupby([train_pdf[key] for key in keys])
        return (groups.transform("sum") + prior_weight * prior_mean) / (
            groups.transform("size") + prior_weight
        )

    target = np.arcsinh(train_pdf.score)
    unit_effect = 0
    for _ in range(suggestions.N_ITERATIONS):
        global_mean = (target - unit_effect).mean()
        setting_effect = compute_shrunk_mean(
            target - unit_effect, ["setting"], suggestions.SETTING_PRIOR, global_mean
        )
        patient_effect = compute_shrunk_mean(
            target - setting_effect, ["patient_id"], suggestions.PATIENT_PRIOR
        )
        unit_effect = patient_effect + compute_shrunk_mean(
            target - setting_effect - patient_effect, UNIT_KEYS, suggestions.HAND_PRIOR
        )
    effect_by_setting = dict(zip(train_pdf.setting, setting_effect))
    effect_by_patient = dict(zip(train_pdf.patient_id, patient_effect))
    effect_by_unit = dict(zip(zip(train_pdf.patient_id, train_pdf.hand), unit_effect))
    return lambda patient_id, hand, setting: np.sinh(
        effect_by_setting.get(setting, global_mean)
        + effect_by_unit.get((patient_id, hand), effect_by_patient.get(patient_id, 0))
    )


def test_predictions_and_suggestions_match_reference_model(ranking, many_partitions):
    result_pdf = suggest_untried_settings(ranking).rows.toPandas()
    scored_pdf = result_pdf[result_pdf.score.notna()]
    suggested_pdf = result_pdf[result_pdf.score.isna()]
    assert scored_pdf.groupby(["patient_id", "setting"]).fold.nunique().max() == 1
    for fold, held_out_pdf in scored_pdf.groupby("fold"):
        predict = fit_reference_model(scored_pdf[scored_pdf.fold != fold])
        expected = [
            predict(*row) for row in held_out_pdf[[*UNIT_KEYS, "setting"]].values
        ]
        assert held_out_pdf.predicted_score.tolist() == pytest.approx(expected)
    predict, expected = fit_reference_model(scored_pdf), []
    for unit, unit_pdf in scored_pdf.groupby(UNIT_KEYS):
        untried = set(scored_pdf.setting) - set(unit_pdf.setting)
        top_settings = sorted(
            (-predict(*unit, setting), setting) for setting in untried
        )[:3]
        expected += [
            (*unit, rank, name, pytest.approx(-neg_score))
            for rank, (neg_score, name) in enumerate(top_settings, 1)
        ]
    actual_pdf = suggested_pdf[[*UNIT_KEYS, "suggestion", "setting", "predicted_score"]]
    assert sorted(actual_pdf.itertuples(index=False, name=None)) == expected


def test_held_out_predictions_have_no_target_leakage(ranking):
    def predict_all_and_first_fold(scores_df):
        result_df = suggest_untried_settings(scores_df).rows
        return result_df, result_df.where("fold = 0").drop("score")

    result_df, before_df = predict_all_and_first_fold(ranking)
    perturbed_score = (
        F.when(F.col("fold") == 0, 1e6).otherwise(F.col("score")).alias("score")
    )
    _, after_df = predict_all_and_first_fold(
        result_df.select(
            *UNIT_KEYS, F.col("setting").alias("condition"), perturbed_score
        )
    )
    assert_same_rows(after_df, before_df)


def test_spelling_variants_and_unscored_settings_count_as_tried(spark):
    scores = [
        ("a", "Left", label("pr01"), 1),
        ("a", "Left", label("Pr1"), 3),
        ("a", "Left", label("level 02"), None),
        ("a", "Left", "Med On - DBS Off", 9),
        ("b", "Left", label("Level2"), float("inf")),
        ("b", "Left", label("Pr3"), 1e300),
        ("b", "Left", label("Pr4"), None),
        ("c", "Left", label("Pr4"), None),
    ]
    result_df = suggest_untried_settings(
        create_local_dataframe(spark, scores, RANKING_SCHEMA)
    ).rows
    assert collect_sorted_tuples(
        result_df, "patient_id", "setting", "score", "suggestion"
    ) == [
        ("a", label("Pr1"), 2, None),
        ("a", label("Pr3"), None, 1),
        ("b", label("Level2"), float("inf"), None),
        ("b", label("Pr1"), None, 1),
        ("b", label("Pr3"), 1e300, None),
    ]
    assert np.isfinite(result_df.toPandas().predicted_score).all()


def test_held_out_accuracy_on_large_cohort(spark, tmp_path):
    tables_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    result_pdf = QUERIES["suggest_untried_settings"](
        spark, tables_dir, str(tmp_path)
    ).toPandas()
    observed, predicted = (
        result_pdf.dropna(subset="score")[column]
        for column in ("score", "predicted_score")
    )
    spearman = observed.rank().corr(predicted.rank())
    mae = (observed - predicted).abs().mean()
    baseline_mae = (observed - observed.median()).abs().mean()
    assert spearman >= 0.6 and mae < baseline_mae
    [reported_metrics] = pd.read_parquet(tmp_path / "evaluation").values
    assert reported_metrics == pytest.approx(
        [len(observed), spearman, mae, baseline_mae]
    )

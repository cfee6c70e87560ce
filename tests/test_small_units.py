"""Tests that hands with few trials are resampled in one step, matching the chunked bootstrap."""

from kinerank import STANDARD_CATALOG
from kinerank.operators import scenarios
from tests.helpers import create_trials_df, collect_sorted_tuples


def test_bootstrap_shuffles_resamples_only_for_large_units(spark, monkeypatch):
    def generate_trials(trial_indices):
        names = ("left", "dbson_pr1_left", "dbson_pr2_left")
        return {
            f"{name} {n}": (n + i) % 3 + i / 8
            for i, name in enumerate(names)
            for n in trial_indices
        }

    def spy_resampled_tallies(chunked_df, *args):
        shuffled_patients.append(
            collect_sorted_tuples(chunked_df.select("patient_id").distinct())
        )
        return original_resampled_tallies(chunked_df, *args)

    trials_df = create_trials_df(
        spark, {"few": generate_trials(range(3)), "many": generate_trials(range(45))}
    )
    shuffled_patients = []
    original_resampled_tallies = scenarios._resampled_tallies
    monkeypatch.setattr(scenarios, "_resampled_tallies", spy_resampled_tallies)
    bootstrap_rows = collect_sorted_tuples(
        scenarios.bootstrap_best_setting(trials_df, STANDARD_CATALOG)
    )
    assert shuffled_patients == [[("many",)]]
    monkeypatch.setattr(
        scenarios, "_by_unit_size", lambda units_df, _: (units_df.limit(0), units_df)
    )
    assert bootstrap_rows == collect_sorted_tuples(
        scenarios.bootstrap_best_setting(trials_df, STANDARD_CATALOG)
    )

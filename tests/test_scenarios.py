"""Test bootstrap, leave-one-out and attribute-subset rankings against brute-force references."""

import itertools
import math
import random
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from kinerank import STANDARD_CATALOG, Catalog, analyze_measurements
from kinerank.operators import scenarios
from kinerank.operators.blocks import rank_scenarios
from kinerank.operators.sensitivity import minimal_attribute_set
from kinerank.queries import QUERIES
from kinerank.queries.inputs import QueryInputs
from kinerank.tasks import create_local_dataframe
from tests import awkward, brute_force
from tests.helpers import (
    MEASUREMENTS_SCHEMA,
    assert_same_rows,
    run_sql_definition,
    label,
    collect_sorted_tuples,
)

ATTRIBUTES = ("Custom", "StdSpeed", "Custom")


def create_measurements_df(spark, settings_by_patient):
    rows = [
        (patient, f"{label(setting)} left {trial_index}.csv", attribute, str(value))
        for patient, settings in settings_by_patient.items()
        for setting, trials in settings.items()
        for trial_index, trial in enumerate(trials)
        for attribute, value in zip(ATTRIBUTES, trial)
    ]
    schema = (
        "patient_id string, file_name string, attribute_raw string, value_raw string"
    )
    return create_local_dataframe(spark, rows, schema)


def compute_win_shares(settings, resamples):
    """Return each condition's win rate. Each resample lists the sampled trials per setting."""
    winners = []
    for resample in resamples:
        means = brute_force.compute_means(
            (label(setting), attribute, value)
            for setting, trials in zip(settings, resample)
            for trial in trials
            for attribute, value in zip(ATTRIBUTES, trial)
        )
        winners.append(
            next((condition for condition, _ in brute_force.ranking(means)), None)
        )
    return defaultdict(
        float, {key: n / len(winners) for key, n in Counter(winners).items()}
    )


def test_bootstrap_probabilities_match_exhaustive_resampling(spark):
    settings_by_patient = {
        "close": {
            "base": [(1, 2), (2, 1)],
            "Pr1": [(5, 1), (3, 2), (4, 4, 9)],
            "Pr2": [(4, 1), (5, 3)],
        },
        "gaps": {
            "base": [(1, 1), (None,)],
            "Pr1": [(9,), (2, 3)],
            "Pr2": [(4, 1), (math.inf, 2)],
        },
        "tied": {
            "base": [(1,)],
            "Pr10": [(2,), (3,)],
            "Pr2": [(2,), (3,)],
            "Pr3": [(0,)],
        },
        "single": {"base": [(1,)], "Pr1": [(2,)], "Pr2": [(3,)]},
    }
    rows = scenarios.bootstrap_best_setting(
        create_measurements_df(spark, settings_by_patient),
        STANDARD_CATALOG,
        resamples=4000,
    ).collect()
    assert len(rows) == 9
    for patient, settings in settings_by_patient.items():
        resamples = (
            itertools.product(trials, repeat=len(trials))
            for trials in settings.values()
        )
        exact_shares = compute_win_shares(settings, itertools.product(*resamples))
        for row in (row for row in rows if row.patient_id == patient):
            tolerance = 0 if patient == "single" else 0.03
            assert row.p_best == pytest.approx(
                exact_shares[row.condition], abs=tolerance
            )


def test_chunked_bootstrap_matches_simulation(spark, many_partitions):
    rng = random.Random(1)

    def generate_trials(count, mean):
        noise = [rng.gauss(0, 1) for _ in range(count // 2)]
        return [(mean + sign * value,) for value in noise for sign in (1, -1)]

    trial_specs = {
        "base": (4, 0),
        "Pr1": (420, 3),
        "Pr2": (450, 3.03),
        "Pr3": (20, 2.9),
    }
    settings = {
        setting: generate_trials(*spec) for setting, spec in trial_specs.items()
    }
    measurements = create_measurements_df(spark, {"home": settings})
    bootstrap_df = scenarios.bootstrap_best_setting(
        measurements, STANDARD_CATALOG, resamples=400, chunk_size=64
    )
    resamples = (
        [rng.choices(t, k=len(t)) for t in settings.values()] for _ in range(1500)
    )
    simulated_shares = compute_win_shares(settings, resamples)
    assert collect_sorted_tuples(bootstrap_df, "rank", "condition", "p_best") == [
        (
            rank,
            label(setting),
            pytest.approx(simulated_shares[label(setting)], abs=0.08),
        )
        for rank, setting in enumerate(["Pr2", "Pr1", "Pr3"], start=1)
    ]


def test_bootstrap_preserves_ranking_and_ignores_row_order(spark, awkward_tables):
    inputs = QueryInputs(spark, awkward_tables)
    bootstrap_df = QUERIES["bootstrap_best_setting"](spark, awkward_tables)
    ranking = run_sql_definition(awkward_tables, "rank_settings")
    assert_same_rows(bootstrap_df.drop("p_best"), ranking.drop_columns("score"))
    shuffled_df = inputs["trials_raw"].repartition(5, "value_raw")
    assert collect_sorted_tuples(
        scenarios.bootstrap_best_setting(shuffled_df, inputs.catalog)
    ) == collect_sorted_tuples(bootstrap_df)


@hypothesis.settings(max_examples=2, deadline=None, database=None)
@hypothesis.given(st.randoms(use_true_random=True), st.floats(0, 1))
def test_scoring_implementations_agree(spark, rng, shrinkage):
    """The array expressions, NumPy kernel and greedy search's sums select the same best setting."""
    catalog = Catalog(awkward.CATALOG[:3])
    conditions = [label(setting) for setting in ("base", "Pr1", "Pr2", "Pr3")]
    values = [1.0, 2.0, 3.0, -4.5] * 6 + [math.nan, math.inf]
    means = np.array(rng.choices(values, k=100 * 4 * 3)).reshape(100, 4, 3)
    rows = [
        (f"{unit:03d}", "Left", conditions[i], "", catalog.names[j], mean)
        for (unit, i, j), mean in np.ndenumerate(means)
    ]
    df = create_local_dataframe(spark, rows, MEASUREMENTS_SCHEMA)
    analysis = analyze_measurements(df, catalog, shrinkage=shrinkage).materialized()
    kernel_winners = rank_scenarios(means, 0, catalog.signs, shrinkage).winners(
        conditions
    )
    assert collect_sorted_tuples(analysis.best, "patient_id", "condition", "score") == [
        pytest.approx((f"{unit:03d}", *best))
        for unit, best in enumerate(kernel_winners)
        if best[0]
    ]
    *_, final_step = minimal_attribute_set(
        analysis.units, catalog, 3, shrinkage
    ).collect()
    assert final_step.n_agree == final_step.n_units > 0


def test_leave_one_trial_out_is_independent_of_block_size(spark, awkward_tables):
    inputs = QueryInputs(spark, awkward_tables)
    result_df = scenarios.leave_one_trial_out(
        inputs["trials_raw"], inputs.catalog, block_size=3
    )
    assert_same_rows(
        result_df, run_sql_definition(awkward_tables, "leave_one_trial_out")
    )


def test_leave_one_trial_out_handles_extreme_and_infinite_values(spark):
    settings_by_patient = {
        str(outlier): {
            "base": [(1, 3)],
            "Pr1": [(2.5, 1.5), (outlier,)],
            "Pr2": [(2, 2)],
        }
        for outlier in (1e20, -1e20, math.inf, -math.inf)
    }
    result_df = scenarios.leave_one_trial_out(
        create_measurements_df(spark, settings_by_patient), STANDARD_CATALOG
    )
    without_outlier_df = result_df.filter("endswith(file_name, 'Pr1 left 1.csv')")
    assert (
        collect_sorted_tuples(without_outlier_df, "condition", "score")
        == [(label("Pr1"), 1.5)] * 4
    )


def test_unknown_attributes_do_not_widen_scenario_arrays(spark):
    settings = {"base": [(0,)] * 150, "Pr1": [(1,)] * 150, "Pr2": [(2,)] * 150}
    unknown_df = spark.range(50_000).selectExpr(
        "'p'", "'dbson_Pr3_left'", "concat('t', id)", "'1'"
    )
    df = create_measurements_df(spark, {"p": settings}).union(unknown_df)
    bootstrap_df = scenarios.bootstrap_best_setting(df, STANDARD_CATALOG)
    assert collect_sorted_tuples(bootstrap_df, "rank", "condition", "p_best") == [
        (1, label("Pr2"), 1),
        (2, label("Pr1"), 0),
        (3, label("Pr3"), 0),
    ]


def test_greedy_attribute_selection_matches_brute_force(spark, awkward_tables):
    cells_by_unit = defaultdict(list)
    for cell in run_sql_definition(awkward_tables, "trial_means").to_pylist():
        cells_by_unit[cell["patient_id"], cell["hand"]].append(
            (cell["condition"], cell["attribute"], cell["mean_value"])
        )

    def get_best_condition(means, attributes=None):
        top_ranked = brute_force.ranking(means, only=attributes)[:1]
        return next(
            (condition for condition, score in top_ranked if score is not None), None
        )

    unit_means = [brute_force.compute_means(cells) for cells in cells_by_unit.values()]
    scored_units = [
        (means, best) for means in unit_means if (best := get_best_condition(means))
    ]
    selected, expected = [], []
    for step in range(1, 6):
        agreement_counts = {
            name: sum(
                get_best_condition(means, [*selected, name]) == best
                for means, best in scored_units
            )
            for name in (attribute.name for attribute in awkward.CATALOG)
            if name not in selected
        }
        selected.append(max(agreement_counts, key=agreement_counts.get))
        expected.append(
            (step, selected[-1], agreement_counts[selected[-1]], len(scored_units))
        )
    assert (
        collect_sorted_tuples(QUERIES["minimal_attribute_set"](spark, awkward_tables))
        == expected
    )

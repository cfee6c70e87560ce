"""Test scoring, ranking and views with manually computed cases and property-based tests."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinerank import STANDARD_CATALOG, Attribute, Catalog, analyze, analyze_measurements
from kinerank.operators import views
from kinerank.queries.inputs import QueryInputs
from kinerank.tasks import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    MEASUREMENTS_SCHEMA,
    assert_same_rows,
    label,
    create_trials_df,
    collect_sorted_tuples,
)

ATTRIBUTES = ("MeanAmplitude", "Frequency", "StdAmplitude", "MeanSpeed")
MEDICATED = "Med On - DBS Off"

CASES = {
    "normal": [
        ("base", 9, 2, 5, 7),
        ("base", 11, 2, None, 7),
        ("Pr1", 12, 3, 4, 8),
        ("Pr2", 20, 4, 1, 8),
        ("Pr10", 16, 5, 7, 8),
    ],
    "missing term": [
        ("base", 10, 2),
        ("Pr1", 12, 3),
        ("Pr2", 20, None),
        ("Pr3", 16, 5),
    ],
    "missing at baseline": [("base", 10, None), ("Pr1", 12, 3), ("Pr2", 14, 9)],
    "all worse": [("base", 10), ("Pr1", 6), ("Pr2", 9), ("Pr10", 9), ("Pr11", None)],
    "none complete": [
        ("base", 10, 2, 5),
        ("Pr1", None, 3, 4),
        ("Pr2", 12, None, 3),
        ("Pr3", 14, 5, None),
    ],
    "pinned winner": [("base", 10), (MEDICATED, 19), ("Pr2", 13), ("Pr10", 16)],
    "infinite": [("base", 10, 2), ("Pr1", math.inf, 3), ("Pr2", 11, 5), ("Pr3", 12, 4)],
    "one candidate": [("base", 10), ("Pr1", 10)],
    "only baseline": [("base", 10)],
    "blank baseline": [("base", None), ("Pr1", 1), ("Pr2", 2)],
    "no baseline": [("Pr1", 1), ("Pr2", 2)],
}

RANKINGS = {
    "normal": {"Pr2": 6.608333, "Pr10": 2.595833, "Pr1": 1.483333},
    "missing term": {"Pr3": 5.144750, "Pr1": 1.714917, "Pr2": None},
    "missing at baseline": {"Pr2": 4, "Pr1": 2},
    "all worse": {"Pr2": -1, "Pr10": -1, "Pr1": -4},
    "none complete": {"Pr1": None, "Pr2": None, "Pr3": None},
    "pinned winner": {MEDICATED: 9, "Pr10": 6, "Pr2": 3},
    "infinite": {"Pr2": 3, "Pr3": 2, "Pr1": 1},
}


@pytest.fixture(scope="module")
def measurements(spark):
    rows = [
        (case, "Right", label(setting), str(trial_index), attribute, value)
        for case, trials in CASES.items()
        for trial_index, (setting, *values) in enumerate(trials)
        for attribute, value in zip(ATTRIBUTES, values)
    ]
    return create_local_dataframe(spark, rows, MEASUREMENTS_SCHEMA)


@pytest.fixture(scope="module")
def analysis(measurements):
    return analyze_measurements(measurements).materialized()


def of(patient_id, df, *columns):
    return collect_sorted_tuples(df.filter(F.col("patient_id") == patient_id), *columns)


@pytest.mark.parametrize(
    "kept", ["true", "value IS NOT NULL"], ids=["null cells", "absent cells"]
)
def test_rankings(measurements, kept):
    ranking_df = analyze_measurements(measurements.filter(kept)).ranking
    assert collect_sorted_tuples(
        ranking_df, "patient_id", "rank", "condition", "score"
    ) == [
        pytest.approx((case, rank, label(setting), score), abs=1e-6)
        for case in sorted(RANKINGS)
        for rank, (setting, score) in enumerate(RANKINGS[case].items(), start=1)
    ]


def test_constant_attribute_has_no_weight(analysis):
    assert of("normal", analysis.weights, "attribute", "responsiveness", "weight") == [
        pytest.approx(("Frequency", 1, 0.145833), abs=1e-6),
        pytest.approx(("MeanAmplitude", 4, 0.483333), abs=1e-6),
        pytest.approx(("StdAmplitude", 3, 0.370833), abs=1e-6),
    ]


def test_optimal_effect_includes_all_attributes_and_preserves_sign(analysis):
    assert of(
        "normal", analysis.optimal_effect, "attribute", "baseline_value", "effect"
    ) == [
        ("Frequency", 2, 2),
        ("MeanAmplitude", 10, 10),
        ("MeanSpeed", 7, 1),
        ("StdAmplitude", 5, -4),
    ]


def test_status_reports_each_reason_for_missing_ranking(spark, measurements):
    overrides_df = create_local_dataframe(
        spark,
        [
            (1, "all worse", None, True, 0),
            (3, "normal", None, None, 0),
            (2, "normal", "superseded", True, 0),
        ],
        "override_id int, patient_id string, baseline string, skip_patient boolean, entered_at int",
    )
    patients_df = create_local_dataframe(
        spark, [(case,) for case in [*CASES, "no files"]], "patient_id string"
    )
    status_rows = (
        analyze_measurements(measurements, overrides=overrides_df)
        .status(patients_df)
        .collect()
    )
    expected = {
        ("no files", "Left"): ("no_valid_data", 0),
        ("all worse", "Right"): ("skipped", 0),
        ("no baseline", "Left"): ("baseline_not_found", 0),
        ("normal", "Left"): ("no_hand_data", 0),
        ("blank baseline", "Right"): ("baseline_missing_for_hand", 0),
        ("only baseline", "Right"): ("no_candidates", 0),
        ("one candidate", "Right"): ("no_responsive_attributes", 0),
        ("none complete", "Right"): ("ok", 0),
        ("normal", "Right"): ("ok", 3),
    }
    actual = {
        (row.patient_id, row.hand): (row.status, row.n_scored) for row in status_rows
    }
    assert {unit: actual[unit] for unit in expected} == expected


def test_view_layouts(analysis):
    cells = analysis.report().collect()

    def get_layout(case, view):
        view_cells = [
            cell for cell in cells if (cell.patient_id, cell.view_name) == (case, view)
        ]
        rows = sorted(
            {
                (c.row_pos, c.condition.split(" - ")[-1] + "*" * c.is_best)
                for c in view_cells
            }
        )
        columns = sorted({(cell.col_pos, cell.display_name) for cell in view_cells})
        return (
            [r for _, r in rows],
            [c for _, c in columns],
            {cell.color_limit for cell in view_cells},
        )

    display_names = ["Mean Amplitude", "SD of Amplitude", "Mean Speed", "Frequency"]
    assert get_layout("normal", "engineering") == (
        ["Pr1", "Pr10", "Pr2*"],
        display_names,
        {10},
    )
    assert get_layout("normal", "clinical") == (
        ["Pr2*", "Pr10", "Pr1"],
        display_names[:2] + display_names[3:],
        {10},
    )
    for view in ("engineering", "clinical"):
        assert get_layout("pinned winner", view)[0] == ["Pr10", "Pr2", "DBS Off*"]
    assert get_layout("infinite", "engineering")[2] == {math.inf}
    assert get_layout("infinite", "clinical")[2] == {3}
    assert get_layout("one candidate", "engineering") == (
        ["Pr1"],
        display_names[:1],
        {views.FLAT_COLOR_LIMIT},
    )
    assert get_layout("one candidate", "clinical") == ([], [], set())
    assert get_layout("no baseline", "engineering") == ([], [], set())


def test_chunked_report_matches_unchunked_report(analysis, monkeypatch):
    expected = collect_sorted_tuples(analysis.report())
    monkeypatch.setattr(views, "CELLS_PER_PART", 5)
    chunked_df = analysis.report().withColumn("task", F.spark_partition_id())
    assert collect_sorted_tuples(chunked_df.drop("task")) == expected
    assert len(set(of("normal", chunked_df, "task"))) > 1


def test_large_catalog_distinguishes_missing_from_null_attributes(spark):
    catalog = Catalog(Attribute(f"a{i}", f"A{i:03d}", "higher", "") for i in range(130))
    values = {"A000": 1, "A063": None, "A065": 2, "A129": 3, "Other": None}
    rows = [
        ("p", "Left", "c", "", attribute, value) for attribute, value in values.items()
    ]
    summary_df = analyze_measurements(
        create_local_dataframe(spark, rows, MEASUREMENTS_SCHEMA), catalog
    ).summary
    assert collect_sorted_tuples(summary_df, "attribute", "mean_value") == list(
        values.items()
    )


def test_single_hand_analysis_matches_filtered_full_analysis(spark):
    trials_df = create_trials_df(
        spark,
        {
            "baseline on the right": {
                "right": 1,
                "dbson_pr1_left": 2,
                "dbson_pr2_left": 3,
            },
            "ranked": {"left": 1, "dbson_pr1_left": 2, "dbson_pr2_left": 4, "right": 9},
        },
    )
    patients_df = trials_df.select("patient_id").distinct()
    both_hands = analyze(trials_df).materialized()
    left_hand = analyze(trials_df, hand="Left")
    assert of("baseline on the right", left_hand.details, "mean_value", "rank") == [
        (2, None),
        (3, None),
    ]
    assert collect_sorted_tuples(left_hand.status(patients_df), "hand", "status") == [
        ("Left", "baseline_missing_for_hand"),
        ("Left", "ok"),
    ]
    assert (
        collect_sorted_tuples(left_hand.report())
        == collect_sorted_tuples(both_hands.report("Left"))
        != []
    )
    for result_name in ("summary", "weights", "ranking", "details"):
        assert collect_sorted_tuples(
            getattr(left_hand, result_name)
        ) == collect_sorted_tuples(
            getattr(both_hands, result_name).filter("hand = 'Left'")
        )
    with pytest.raises(ValueError, match="Only the Left hand"):
        left_hand.report("Right")


@pytest.mark.parametrize(
    "n_settings, n_names, setting_of_name",
    [(4000, 4000, "id"), (93, 200_000, "1")],
    ids=["an unknown attribute per setting", "a trace with very many names"],
)
def test_unknown_attributes_are_stored_sparsely(
    spark, n_settings, n_names, setting_of_name
):
    known_df = spark.range(n_settings).selectExpr(
        "id AS n", "'Frequency' AS attribute", "id AS value"
    )
    unknown_df = spark.range(n_names).selectExpr(
        setting_of_name, "concat('t', id)", "1"
    )
    measurements = known_df.union(unknown_df).selectExpr(
        "'p' AS patient_id",
        "'Right' AS hand",
        f"IF(n = 0, '{label('base')}', concat('{label('Pr')}', n)) AS condition",
        "attribute",
        "value",
    )
    analysis = analyze_measurements(measurements).materialized()
    last_setting = n_settings - 1
    assert collect_sorted_tuples(analysis.best, "condition", "score") == [
        (label(f"Pr{last_setting}"), last_setting)
    ]
    assert analysis.summary.count() == n_settings + n_names
    assert analysis.results.count() == 1 + 2 * (1 + n_names)


@pytest.mark.parametrize(
    "option", [{"shrinkage": 1.5}, {"shrinkage": math.nan}, {"hand": "left"}]
)
def test_rejects_invalid_options(measurements, option):
    with pytest.raises(ValueError):
        analyze_measurements(measurements, **option)


def test_weights_sum_to_one_and_are_uniform_at_full_shrinkage(spark, awkward_tables):
    measurements = QueryInputs(spark, awkward_tables).measurements()
    for shrinkage, agg_expr in ((0.1, "sum(weight)"), (1, "max(weight) * count(*)")):
        weights_df = analyze_measurements(measurements, shrinkage=shrinkage).weights
        totals_df = weights_df.groupBy("patient_id", "hand").agg(F.expr(agg_expr))
        totals = [row[-1] for row in totals_df.collect()]
        assert totals and totals == pytest.approx([1] * len(totals))


def test_scores_scale_linearly_and_ignore_offsets(measurements, analysis):
    offset = STANDARD_CATALOG.position("attribute") * 100
    transformed = analyze_measurements(
        measurements.withColumn("value", F.col("value") * 3 + offset)
    )
    assert_same_rows(
        transformed.ranking, analysis.ranking.withColumn("score", F.col("score") * 3)
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True), st.floats(0, 1), st.sampled_from(["base", "Pr2"])
)
def test_ranking_matches_brute_force_on_random_input(spark, rng, shrinkage, baseline):
    conditions = [
        label(setting) for setting in ("base", "Pr1", "Pr2", "Pr10", "pr02", MEDICATED)
    ]
    values = [1.0, 2.0, 3.0, -4.5] * 8 + [None, math.nan, math.inf, -math.inf]
    records_by_patient = {
        f"{patient_index:03d}": [
            (rng.choice(conditions), rng.choice(ATTRIBUTES[:3]), rng.choice(values))
            for _ in range(rng.randrange(50))
        ]
        for patient_index in range(150)
    }
    rows = [
        (p, "Left", c, "", a, v)
        for p, records in records_by_patient.items()
        for c, a, v in records
    ]
    df = create_local_dataframe(spark, rng.sample(rows, len(rows)), MEASUREMENTS_SCHEMA)
    ranking_df = analyze_measurements(
        df, baseline=label(baseline), shrinkage=shrinkage
    ).ranking
    assert collect_sorted_tuples(
        ranking_df, "patient_id", "rank", "condition", "score"
    ) == [
        pytest.approx((patient, rank, *entry))
        for patient, records in records_by_patient.items()
        for rank, entry in enumerate(
            brute_force.ranking(
                brute_force.compute_means(records), label(baseline), shrinkage
            ),
            start=1,
        )
    ]

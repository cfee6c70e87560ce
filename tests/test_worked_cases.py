"""Hand-calculated test cases, including ties and missing values. All data is synthetic."""

from datetime import UTC, timedelta
from math import sqrt

import pytest

from kinerank import Catalog, analyze
from kinerank.operators import (
    audits,
    baselines,
    cohort,
    comparisons,
    duplicates,
    files,
    population,
    profiles,
    progress,
    sensitivity,
)
from kinerank.operators.measurements import label_trials
from kinerank.operators.tallies import merge_spellings
from kinerank.plans.analysis import Analysis
from kinerank.sources.tables import SCHEMAS, Tables
from kinerank.streaming.registry import STREAMS
from kinerank.streaming.replay import replay
from kinerank.tasks import create_local_dataframe
from tests import awkward
from tests.awkward import START
from tests.helpers import label, create_trials_df, collect_sorted_tuples

CATALOG = Catalog([awkward.CATALOG[0], awkward.CATALOG[3]])
AMPLITUDE, RATE = CATALOG.names
BASE, MED = label("base"), "Med On - DBS Off"
L1, L2, L3 = (label(f"Level{n}") for n in (1, 2, 3))
PR1, PR2, PR02, PR3, PR4, PR5, PR6 = map(
    label, ["Pr1", "Pr2", "pr02", "Pr3", "Pr4", "Pr5", "Pr6"]
)

# The left hand of patient "a" improves by 1, 2, 3 in rate and 6, 3, 0 in amplitude, giving weights
# of 0.275 and 0.725 and level scores of 4.625, 2.725 and 0.825. The right hand has two ties.
PATIENTS = {
    "a": {
        "left": {"rate": 1, "meanamplitude": 10},
        "dbson Level1 left": {"rate": 2, "meanamplitude": 16},
        "dbson Level2 left": {"rate": 3, "meanamplitude": 13},
        "dbson Level3 left": {"rate": 4, "meanamplitude": 10},
        "right": 0,
        "medon right": 3,
        "dbson Level1 right": 1,
        "dbson Level2 right": 3,
        "dbson Level3 right": 1,
    },
    "b": {
        "left": {"rate": 1, "Tilt": "n/a"},
        "dbson Pr1 left": 1,
        "dbson Pr2 left": 3,
        "dbson pr02 left": 7,
        "dbson Pr3 left": 5,
        "dbson Pr4 left": {"rate": "1,5", "Tilt": 2},
        "dbson Pr5 left": {"Tilt": 3},
        "dbson Pr6 left": "",
    },
}


@pytest.fixture(scope="module")
def rows(spark):
    return create_trials_df(spark, PATIENTS)


@pytest.fixture(scope="module")
def analysis(rows):
    return analyze(rows, CATALOG).materialized()


def assert_rows_approx_equal(actual_df, *expected_rows):
    assert collect_sorted_tuples(actual_df) == [
        pytest.approx(row, abs=1e-9) for row in expected_rows
    ]


def test_best_settings_include_runners_up(analysis):
    assert_rows_approx_equal(
        analysis.best,
        ("a", "Left", L1, 4.625, L2, 1.9, 3, 3),
        ("a", "Right", MED, 3, L2, 0, 4, 4),
        ("b", "Left", PR02, 6, PR3, 2, 6, 4),
    )
    merged_best_df = Analysis(merge_spellings(analysis.tallies, CATALOG), CATALOG).best
    assert_rows_approx_equal(
        merged_best_df.filter("patient_id = 'b'"), ("b", "Left", PR2, 4, PR3, 0, 5, 3)
    )


def test_intermediate_results_with_missing_values(analysis):
    def select_patient_b(df):
        return df.filter("patient_id = 'b'").drop("patient_id", "hand")

    stddev = sqrt(20 / 3)
    assert_rows_approx_equal(
        select_patient_b(analysis.baseline_values), (RATE, 1, 1), ("Tilt", None, 0)
    )
    assert_rows_approx_equal(
        select_patient_b(analysis.responsiveness),
        (RATE, 4, stddev, True),
        ("Tilt", 0, 0, False),
    )
    assert_rows_approx_equal(
        select_patient_b(analysis.wide_summary),
        (BASE, 1, None, 1, 0),
        (PR1, 2, None, 1, 0),
        (PR2, 3, None, 3, 0),
        (PR3, 5, None, 5, 0),
        (PR4, 6, None, None, 1),
        (PR5, 7, None, None, 1),
        (PR02, 4, None, 7, 0),
    )
    assert_rows_approx_equal(
        select_patient_b(analysis.details).filter("is_baseline OR rank IN (1, 5)"),
        (BASE, RATE, True, 1, None, stddev, 1, None, None),
        (BASE, "Tilt", True, None, None, None, None, None, None),
        (PR4, RATE, False, None, None, stddev, 1, None, 5),
        (PR4, "Tilt", False, 2, None, None, None, None, 5),
        (PR02, RATE, False, 7, 6, stddev, 1, 6, 1),
        (PR02, "Tilt", False, None, None, None, None, 6, 1),
    )


def test_available_conditions_and_baseline_resolution(spark, rows):
    conditions_df = baselines.available_conditions(rows)
    assert_rows_approx_equal(
        conditions_df.filter("patient_id = 'a' AND condition_key < 2"),
        ("a", BASE, 1, 0, 1, True, 1, 1),
        ("a", L1, 2, 1, 3, False, 1, 1),
        ("a", MED, 5, 0, 2, False, 0, 1),
    )
    override_rows = [
        (2, "a", MED, None, START),
        (1, "a", None, True, START),
        (3, "b", MED, False, START),
    ]
    overrides_df = create_local_dataframe(
        spark, override_rows, SCHEMAS["baseline_overrides"]
    )
    assert_rows_approx_equal(
        baselines.resolve_baselines(conditions_df, overrides=overrides_df),
        ("a", MED, True),
    )


def test_audits_report_skipped_data_and_spelling_variants(rows, analysis):
    assert_rows_approx_equal(
        audits.empty_conditions(analysis.matrices), ("b", "Left", PR6, False)
    )
    assert_rows_approx_equal(
        audits.unscored_settings(analysis.grid),
        ("b", "Left", PR4, RATE, "no_value", 1),
        ("b", "Left", PR5, RATE, "absent", 1),
    )
    assert_rows_approx_equal(
        audits.unreadable_values(rows, CATALOG),
        (RATE, "decimal_comma", 1, 1, "1,5"),
        (RATE, "empty", 1, 1, ""),
        ("Tilt", "text", 1, 1, "n/a"),
    )
    variants_df = audits.condition_spelling_variants(label_trials(rows))
    assert_rows_approx_equal(variants_df, ("b", PR2, PR2, 1, 2), ("b", PR02, PR2, 1, 2))


def test_file_name_audit_flags_misnamed_files(spark):
    file_names = [
        "med_off dbs_on left",
        "Med-On DBS_Off left right",
        "medoff dbsoff pr1 level2",
    ]
    trials_df = label_trials(
        create_trials_df(spark, {"p": dict.fromkeys(file_names, 1)})
    )
    assert_rows_approx_equal(
        audits.file_name_audit(trials_df).select("issue", "hand", "in_baseline"),
        ("both_hands", "Left", True),
        ("no_hand", None, False),
        ("no_med_state", "Left", True),
        ("program_while_off", None, False),
        ("several_programs", None, False),
    )


def test_measurement_outliers_and_repeatability(spark):
    values_by_condition = {"left": [1, 2, 2, 4, 16, None], "dbson left": [19, 21]}
    trials = {
        f"{name} {i}": value
        for name, values in values_by_condition.items()
        for i, value in enumerate(values)
    }
    lines_df = create_trials_df(spark, {"p": trials}).selectExpr(
        "*", "file_name upload_id", "1 line_no"
    )
    outliers_df = audits.outlier_measurements(lines_df.union(lines_df), CATALOG)
    assert_rows_approx_equal(
        outliers_df.select("value", "fence_low", "fence_high"), (16, -1, 7)
    )
    # The groups have sizes 5 and 2, means 5 and 20, and sums of squared deviations 156 and 2.
    ms_within = 158 / 5
    ms_between = 15**2 * 10 / 7
    effective_group_size = 7 - 29 / 7
    icc = (ms_between - ms_within) / (
        ms_between + (effective_group_size - 1) * ms_within
    )
    assert_rows_approx_equal(
        audits.trial_repeatability(lines_df, CATALOG),
        (RATE, 2, 7, sqrt(ms_within), icc),
    )


def test_population_statistics(spark, analysis):
    win_rates_df = population.setting_win_rates(analysis.ranking)
    assert_rows_approx_equal(
        win_rates_df.filter(win_rates_df.condition.isin(L2, PR4, MED)),
        ("Left", L2, 1, 1, 0, 0, 2.725, 2.725),
        ("Left", PR4, 1, 0, 0, None, None, None),
        ("Right", L2, 1, 1, 0, 0, 3, 3),
        ("Right", MED, 1, 1, 1, 1, 3, 3),
    )
    folders_df = create_local_dataframe(
        spark, [("a", "X"), ("b", None)], "patient_id string, site_code string"
    )
    assert_rows_approx_equal(
        population.site_rollup(analysis.best, folders_df)
        .filter("hand = 'ALL'")
        .drop("hand"),
        ("site", "X", 1, 2, 2, 2, 3.8125, 3.8125),
        ("site", "unknown", 1, 1, 1, 1, 6, 6),
        ("total", "ALL", 2, 3, 3, 3, 13.625 / 3, 4.625),
    )
    correlations_df = population.attribute_correlations(analysis.units, CATALOG)
    assert_rows_approx_equal(correlations_df, (RATE, AMPLITUDE, 3, -1))


def test_hand_level_and_therapy_comparisons(analysis):
    assert_rows_approx_equal(
        comparisons.hand_congruence(analysis.units), ("a", 1, 1, L1, MED, False)
    )
    therapies_df = comparisons.medication_vs_stimulation(analysis.units)
    assert_rows_approx_equal(therapies_df, ("a", "Right", 3, L2, 3, None, 1))
    bilateral_df = comparisons.bilateral_best_setting(analysis.ranking)
    assert_rows_approx_equal(bilateral_df, ("a", L2, 2.8625, 2.725, 3, 1.9, 0))
    assert_rows_approx_equal(
        comparisons.level_response_trend(analysis.ranking),
        ("a", "Left", "Med Off", 3, -1.9, 6.525, 1, 4.625),
        ("a", "Right", "Med Off", 3, 0, 5 / 3, 2, 3),
    )
    assert_rows_approx_equal(
        comparisons.top_contributing_attributes(analysis.grid, CATALOG).filter(
            f"condition = '{L1}'"
        ),
        ("a", "Left", 1, L1, AMPLITUDE, "Mean Amplitude", 4.35),
        ("a", "Left", 2, L1, RATE, RATE, 0.275),
    )


def test_sensitivity_to_shrinkage_baseline_and_omitted_attributes(analysis):
    shrinkage_df = sensitivity.shrinkage_sensitivity(analysis.units, (0, 100))
    assert_rows_approx_equal(
        shrinkage_df.filter("patient_id = 'a'").drop("patient_id"),
        ("Left", 0, L1, 4.75, True, 1),
        ("Left", 100, L1, 3.5, True, 1),
        ("Right", 0, MED, 3, True, 1),
        ("Right", 100, MED, 3, True, 1),
    )
    baseline_sensitivity_df = sensitivity.baseline_sensitivity(
        analysis.matrices, CATALOG
    )
    assert_rows_approx_equal(
        baseline_sensitivity_df.filter("hand = 'Right'").select(
            "baseline", "condition", "score"
        ),
        *[(BASE, MED, 3), (L1, MED, 2), (L2, MED, 0), (L3, MED, 2), (MED, L2, 0)],
    )
    assert_rows_approx_equal(
        sensitivity.leave_one_attribute_out(analysis.units),
        ("a", "Left", RATE, L1, 6, False),
        ("a", "Left", AMPLITUDE, L3, 3, True),
    )


def test_normalised_scores_are_scale_invariant_and_single_attribute_is_not_flagged(
    rows, analysis
):
    sensitivity_df = sensitivity.scale_sensitivity(analysis.units)
    rate_weight = 0.9 * (1 / 2.5) / (1 / 2.5 + 3 / 12.25) + 0.05
    assert_rows_approx_equal(
        sensitivity_df,
        ("a", "Left", L3, rate_weight * 3 / 2.5, True),
        ("a", "Right", MED, 3 / 1.6, False),
        ("b", "Left", PR02, 6 / 3.4, False),
    )
    to_metres_expr = "IF(attribute_raw = 'meanamplitude', value_raw || 'e-3', value_raw) AS value_raw"
    rescaled_df = analyze(
        rows.selectExpr(*rows.columns[:3], to_metres_expr), CATALOG
    ).units
    rescaled_sensitivity_df = sensitivity.scale_sensitivity(rescaled_df)
    assert_rows_approx_equal(
        rescaled_sensitivity_df,
        *((*row[:4], False) for row in collect_sorted_tuples(sensitivity_df)),
    )


def test_response_profiles_are_standardised_and_complete(spark):
    def make_hand_trials(amplitude):
        settings = {
            "left": (0, 0),
            "dbson pr1 left": (amplitude, 5),
            "dbson pr2 left": (None, 1),
        }
        return {
            name: {"meanamplitude": amp, "rate": rate}
            for name, (amp, rate) in settings.items()
        }

    trials_df = create_trials_df(
        spark,
        {
            "p": make_hand_trials(1),
            "q": make_hand_trials(1),
            "r": make_hand_trials(4),
            "s": make_hand_trials(None),
        },
    )
    profiles_df = profiles.response_profiles(analyze(trials_df, CATALOG).units, CATALOG)
    z_scores_df = profiles_df.selectExpr(
        "patient_id", "z_scores[0] * sqrt(3)", "z_scores[1]"
    )
    assert_rows_approx_equal(z_scores_df, ("p", -1, 0), ("q", -1, 0), ("r", 2, 0))


def test_cohort_outliers_and_percentile_ranks(spark):
    metric_rows = [
        (patient_id, None, "m", "A", value)
        for patient_id, value in zip("abcdefe", [1, 2, 2, 4, 10, None, 22])
    ]
    patient_means_df = cohort.average_by_patient(
        create_local_dataframe(spark, metric_rows, SCHEMAS["cohort_metrics"])
    )
    outliers_df = cohort.cohort_outliers(cohort.with_fences(patient_means_df))
    assert_rows_approx_equal(outliers_df, ("m", "Both", "A", "e", 16, "high", 7))
    ranks_df = cohort.cohort_percentile_ranks(patient_means_df).select(
        "patient_id", "percentile"
    )
    assert_rows_approx_equal(
        ranks_df, ("a", 10), ("b", 40), ("c", 40), ("d", 70), ("e", 90)
    )


def test_ingest_summary_duplicate_files_and_pending_patients(spark, rows):
    file_rows = [
        (
            1,
            "a",
            "dbson_pr10_left.csv",
            "Attribute,Value\nrate,1\nb,2\nc,3\nd,4\ne,5\n",
        ),
        (2, "a", "dbson_pr2.csv", "Attribute,Value\nrate,1\n"),
        (3, "a", "broken_left.csv", None),
        (4, "a", "notes.txt", "x"),
        (
            5,
            "c",
            "left.csv",
            "Value,Attribute\n5.0,e\n4,d\n3,c\n2,b\n2,b\n1e0,RATE\n,f\n",
        ),
        (6, "c", "right.csv", "Attribute,Value\nrate,1\n"),
    ]
    files_df = create_local_dataframe(spark, file_rows, SCHEMAS["trial_files"])
    validated_df = files.validate_trials(files_df)
    folders_df = create_local_dataframe(spark, ["d"], "patient_id string")
    assert_rows_approx_equal(
        files.summarize_ingest(validated_df, folders_df),
        ("a", 3, 2, 1, f"{label('pr2')}, {label('pr10')}"),
        ("c", 2, 2, 0, BASE),
        ("d", 0, 0, 0, ""),
    )
    duplicates_df = duplicates.find_duplicate_trial_files(validated_df, CATALOG).drop(
        "file_name"
    )
    assert_rows_approx_equal(duplicates_df, (1, "a", 1, 2, 2), (5, "c", 1, 2, 2))
    processed_df = create_local_dataframe(spark, ["c", "z"], "patient_id string")
    pending_df = progress.get_pending_patients(
        progress.count_delivered_data(folders_df, rows, files_df), processed_df
    )
    assert_rows_approx_equal(pending_df, ("a", 9, 4), ("b", 8, 0), ("d", 0, 0))


def test_daily_intake_late_files_and_ranking_readiness_streams(spark, tmp_path):
    def timestamp_at(hours):
        return None if hours is None else START + timedelta(hours=hours)

    uploads = [
        ("p", "left", "rate", "1", -24, 0),
        ("p", "dbson_pr1_left", "rate", "2", -24, 3),
        ("p", "dbson_pr2_left", "tilt", "3", None, 3),
        ("p", "no side", "rate", None, 3, 4),
        ("q", "dbson_right", "rate", "4", 3, 4),
    ]
    tables_dir = awkward.write(
        tmp_path,
        {
            "trials_raw": [
                (upload_id, 1, *row[:4], *map(timestamp_at, row[4:]))
                for upload_id, row in enumerate(uploads)
            ],
            "patient_folders": [("p", "X", START)],
            "processed_patients": [("p", timestamp_at(0))],
        },
    )

    def run_stream(name):
        job = STREAMS[name].create(Tables(spark, tables_dir), str(tmp_path / name))
        return replay(Tables(spark, tables_dir)["trials_raw"], job, n_deliveries=1)

    assert collect_sorted_tuples(run_stream("daily_intake")) == [
        (timestamp_at(0).date(), "X", 1, 0, 0, 0, 0),
        (timestamp_at(3).date(), "X", 3, 1, 1, 1, 1),
        (timestamp_at(3).date(), "unknown", 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        run_stream("late_files"), "upload_id", "is_baseline"
    ) == [(1, False), (2, False)]
    ready_row, pending_row = collect_sorted_tuples(run_stream("ranking_readiness"))
    assert (
        ready_row[2].astimezone(UTC),
        ready_row[3],
        ready_row[4].astimezone(UTC),
    ) == (timestamp_at(0), 2, timestamp_at(3))
    assert pending_row == ("q", "Right", None, 1, None)

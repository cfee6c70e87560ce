"""Test models against NumPy references on the full dataset and check their held-out accuracy."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinerank import Catalog, analyze_measurements
from kinerank.models import components, linear, phenotypes, predictions, strengths
from kinerank.models.moments import moments_by
from kinerank.queries import QUERIES
from kinerank.queries.inputs import QueryInputs
from kinerank.tasks import create_local_dataframe
from tests import awkward
from tests.helpers import assert_same_rows, run_sql_definition, collect_sorted_tuples
from tests.test_neighbors import create_profiles_df

UNIT_KEYS = ["patient_id", "hand"]


@pytest.fixture(params=["cohort_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def build_profile_matrix(tables):
    profiles = run_sql_definition(tables, "response_profiles").to_pandas()
    return profiles.pivot(index=UNIT_KEYS, columns="attribute", values="z_score")


def test_moments_impute_missing_values_with_mean(spark):
    matrix = pd.DataFrame(np.random.default_rng(0).normal(3, 2, (50, 3))).mask(
        lambda m: m > 5
    )
    rows = [([None if np.isnan(x) else x for x in row],) for row in matrix.to_numpy()]
    vectors_df = create_local_dataframe(
        spark, rows, "vector array<double>"
    ).repartition(4)
    moments = moments_by(vectors_df, F.lit(0), F.col("vector"), 3)[0]
    assert moments.mean == pytest.approx(matrix.mean().to_numpy())
    assert moments.covariance == pytest.approx(
        matrix.fillna(matrix.mean()).cov().to_numpy()
    )


def test_principal_components_match_numpy_svd(spark, tables):
    matrix = build_profile_matrix(tables)
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    result = QUERIES["response_components"](spark, tables).toPandas()
    assert len(result) == 4 * matrix.shape[1]
    for component_id, component in result.set_index("attribute").groupby("component"):
        axis = axes[component_id - 1]
        sum_of_squares = singular_values[component_id - 1] ** 2
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert component.loading[matrix.columns].to_numpy() == pytest.approx(
            axis, abs=1e-7
        )
        assert component.variance.to_numpy() == pytest.approx(
            sum_of_squares / (len(matrix) - 1)
        )
        assert component.variance_share.to_numpy() == pytest.approx(
            sum_of_squares / (singular_values**2).sum()
        )


def test_component_congruence_matches_svd_of_correlation_matrices(spark, tables):
    changes = (
        run_sql_definition(tables, "changes").to_pandas().dropna(subset="catalog_pos")
    )
    matrix = changes.pivot(
        index=["condition", *UNIT_KEYS], columns="attribute", values="improvement"
    )
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    condition = matrix.index.get_level_values("condition")
    therapy_masks = (
        condition.str.startswith("Med Off - DBS On"),
        condition == "Med On - DBS Off",
    )
    therapy_groups = [matrix[mask] for mask in therapy_masks]
    dbs_axes, med_axes = (
        np.linalg.svd(observations.corr())[2] for observations in therapy_groups
    )
    assert collect_sorted_tuples(QUERIES["component_congruence"](spark, tables)) == [
        pytest.approx(
            (i + 1, j + 1, abs(dbs_axes[i] @ med_axes[j]), *map(len, therapy_groups)),
            abs=1e-7,
        )
        for i, j in itertools.product(range(4), repeat=2)
    ]


def test_component_congruence_is_empty_with_constant_attribute(spark, awkward_tables):
    inputs = QueryInputs(spark, awkward_tables)
    constant_change_expr = "IF(attribute = 'Frequency', IF(condition = 'Med Off - DBS Off', 0, 70.1), value)"
    measurements_df = inputs.measurements().withColumn(
        "value", F.expr(constant_change_expr)
    )
    units = analyze_measurements(measurements_df, inputs.catalog).units
    assert components.component_congruence(units, inputs.catalog).isEmpty()


@pytest.mark.parametrize(
    ("block_meetings", "n_leaders"),
    [(1000, 255), (40, 4)],
    ids=["large blocks", "small blocks"],
)
def test_bradley_terry_expected_wins_match_observed_wins(
    spark, awkward_tables, monkeypatch, block_meetings, n_leaders
):
    monkeypatch.setattr(strengths, "N_LEADERS", n_leaders)
    ranking = run_sql_definition(awkward_tables, "rank_settings").to_pandas()
    pair_counts, wins = Counter(), Counter()
    for _, unit in ranking.dropna(subset="score").groupby(UNIT_KEYS):
        for (a, score_a), (b, score_b) in itertools.permutations(
            zip(unit.condition, unit.score.round(9)), 2
        ):
            pair_counts[a, b] += 1
            wins[a] += (score_a > score_b) + (score_a == score_b) / 2
    ranking_df = spark.createDataFrame(ranking).replace(float("nan"), None)
    result = strengths.consensus_setting_strengths(
        ranking_df, block_meetings, tolerance=1e-6
    ).collect()
    strength = {row.condition: row.strength for row in result}
    assert {row.condition: row.wins for row in result} == dict(wins)
    for a, n_comparisons, n_wins, strength_a in result:
        opponent_counts = {b: pair_counts[a, b] for b in strength}
        expected_wins = sum(
            n * strength_a / (strength_a + strength[b])
            for b, n in opponent_counts.items()
        ) + 2 * strength_a / (strength_a + 1)
        assert (n_comparisons, n_wins + 1) == pytest.approx(
            (sum(opponent_counts.values()), expected_wins), rel=1e-6
        )


def test_small_cohort_strengths_are_solved_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "3"})
    ranking_df = spark.range(6).selectExpr(
        "'p' AS patient_id", "'Left' AS hand", "string(id) AS condition", "1D AS score"
    )
    original_solve = strengths._solve_blocks
    partition_counts = []

    def solve_spy(labels, comparisons):
        solved_df = original_solve(labels, comparisons)
        partition_counts.append(
            solved_df.select(F.spark_partition_id()).distinct().count()
        )
        return solved_df

    monkeypatch.setattr(strengths, "_solve_blocks", solve_spy)
    result = strengths.consensus_setting_strengths(ranking_df).collect()
    assert [row.strength for row in result] == pytest.approx([1] * 6) and set(
        partition_counts
    ) == {3}


def test_strength_is_finite_when_setting_always_wins(spark):
    ranking_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS patient_id",
        "'Left' AS hand",
        "string(id % 2) AS condition",
        "id % 2 AS score",
    )
    (_, _, _, loser), (_, _, _, winner) = collect_sorted_tuples(
        strengths.consensus_setting_strengths(ranking_df)
    )
    assert winner * loser == pytest.approx(1)
    assert 10_000 * loser / (winner + loser) + 2 * loser / (loser + 1) == pytest.approx(
        1
    )


def test_phenotype_clusters_are_compact_deterministic_and_saved(
    spark, tables, tmp_path
):
    matrix = build_profile_matrix(tables)
    members_df = QUERIES["response_phenotypes"](spark, tables, str(tmp_path))
    result = members_df.toPandas().set_index(UNIT_KEYS).loc[matrix.index]
    centroids = matrix.groupby(result.phenotype).mean()
    points = matrix.to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    expected_distances = distances[range(len(result)), result.phenotype - 1]
    assert result.distance.to_numpy() == pytest.approx(expected_distances)
    assert (distances.argmin(axis=1) + 1 == result.phenotype).mean() >= 0.98
    assert list(centroids.index) == [1, 2, 3, 4]
    assert result.groupby("phenotype").size().is_monotonic_decreasing
    assert (result.distance**2).sum() <= 1.1 * min(
        _compute_kmeans_inertia(points, seed) for seed in range(30)
    )
    saved_centroids = pd.read_parquet(tmp_path / "phenotypes")
    saved_centroids = saved_centroids.pivot(
        index="phenotype", columns="attribute", values="mean_z_score"
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy())
    inputs = QueryInputs(spark, tables)
    repartitioned_result = phenotypes.response_phenotypes(
        inputs.profiles().repartition(5), inputs.catalog
    )
    assert_same_rows(repartitioned_result.members, members_df.toArrow())


def _compute_kmeans_inertia(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(30):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("n_rare", [1, 3])
def test_rare_profiles_form_separate_phenotypes(spark, n_rare):
    matrix = np.vstack([np.full((300, 6), 0.1), np.eye(6)[:n_rare]])
    result = phenotypes.response_phenotypes(
        create_profiles_df(spark, matrix), Catalog(awkward.CATALOG)
    )
    cluster_sizes = collect_sorted_tuples(result.members.groupBy("phenotype").count())
    assert cluster_sizes == list(enumerate([300] + [1] * n_rare, start=1))


def test_detects_small_distant_cluster_in_large_cohort(spark):
    rng = np.random.default_rng(3)
    true_labels = rng.permutation(np.append(np.arange(20_000) % 3, [3] * 12))
    matrix = np.diag([1.0, 1, 1, 8, 0, 0])[true_labels] + rng.normal(
        0, 0.02, (len(true_labels), 6)
    )
    result = phenotypes.response_phenotypes(
        create_profiles_df(spark, matrix), Catalog(awkward.CATALOG)
    )
    clusters = [matrix[true_labels == cluster_id] for cluster_id in range(4)]
    reference_inertia = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert (
        result.members.selectExpr("sum(distance * distance)").first()[0]
        <= 1.15 * reference_inertia
    )


def test_classifier_meets_auc_threshold_on_held_out_trials(
    spark, cohort_tables, tmp_path
):
    result = QUERIES["stimulation_state_classifier"](
        spark, cohort_tables, str(tmp_path)
    ).toPandas()
    is_on = result.dbs_state == "DBS On"
    concordance = (
        np.sign(
            np.subtract.outer(result.p_on[is_on].values, result.p_on[~is_on].values)
        )
        + 1
    ) / 2
    assert concordance.mean() >= 0.75
    assert result.p_on.mean() == pytest.approx(is_on.mean(), abs=0.03)
    reported_auc = (
        pd.read_parquet(tmp_path / "evaluation").set_index("scope").area_under_roc
    )
    assert (
        reported_auc["all"] == pytest.approx(concordance.mean())
        and len(reported_auc) == 6
    )


def test_best_score_prediction_outperforms_median_baseline(
    spark, cohort_tables, tmp_path
):
    result = QUERIES["predict_best_score"](
        spark, cohort_tables, str(tmp_path)
    ).toPandas()
    spearman = result.score.rank().corr(result.predicted_score.rank())
    mae = (result.score - result.predicted_score).abs().mean()
    assert spearman >= 0.3 and mae < (result.score - result.score.median()).abs().mean()
    reported_metrics = pd.read_parquet(tmp_path / "evaluation").iloc[0]
    assert tuple(reported_metrics) == pytest.approx((len(result), spearman, mae))


def test_median_imputation_error_is_within_five_percent(spark, cohort_tables, tmp_path):
    result = QUERIES["impute_missing_means"](
        spark, cohort_tables, str(tmp_path)
    ).toPandas()
    relative_errors = (result.estimate / result.observed - 1).abs()
    assert relative_errors.median() <= 0.05
    assert result.filled.equals(result.observed.fillna(result.estimate))
    reported_metrics = pd.read_parquet(tmp_path / "evaluation").set_index("attribute")
    expected = relative_errors.groupby(result.attribute).median().to_dict()
    assert reported_metrics.median_relative_error.to_dict() == pytest.approx(
        expected, rel=0.05
    )


def test_predictions_are_finite_for_edge_case_rows(spark, awkward_tables):
    known_attributes = [attribute.name for attribute in awkward.CATALOG]
    measurements, means, best_settings = (
        run_sql_definition(awkward_tables, name).to_pandas()
        for name in ("measurements", "trial_means", "best_setting")
    )
    valid_means = means[
        np.isfinite(means.mean_value) & means.attribute.isin(known_attributes)
    ]
    expected = {
        ("stimulation_state_classifier", "p_on"): measurements.loc[
            np.isfinite(measurements.value)
            & measurements.attribute.isin(known_attributes),
            ["patient_id", "file_name"],
        ],
        ("predict_best_score", "predicted_score"): best_settings.loc[
            best_settings.score.notna(), UNIT_KEYS
        ],
        ("impute_missing_means", "estimate"): means[[*UNIT_KEYS, "condition"]].merge(
            valid_means[[*UNIT_KEYS, "attribute"]]
        ),
    }
    for (name, prediction_col), expected_keys in expected.items():
        result = QUERIES[name](spark, awkward_tables).toPandas()
        actual_keys = sorted(map(tuple, result[expected_keys.columns].values))
        assert actual_keys == sorted(set(map(tuple, expected_keys.values)))
        assert np.isfinite(result[prediction_col]).all()
        assert (result.groupby("patient_id").fold.nunique() == 1).all()


def predict_original_and_perturbed(
    inputs, predict, column_name, predicate, replacement_expr
):
    """Return predictions before and after perturbing a column in the matching rows of fold 0."""
    original_df = linear.with_fold(inputs.measurements())
    perturbed_df = original_df.withColumn(
        column_name,
        F.expr(f"IF(fold = 0 AND {predicate}, {replacement_expr}, {column_name})"),
    )
    return [predict(df, inputs.catalog).rows for df in (original_df, perturbed_df)]


def assert_only_other_folds_change(original_df, perturbed_df):
    assert_same_rows(
        original_df.where("fold = 0"), perturbed_df.where("fold = 0").toArrow()
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            original_df.where("fold = 1"), perturbed_df.where("fold = 1").toArrow()
        )


def test_held_out_labels_do_not_leak_into_classifier(spark, awkward_tables):
    inputs = QueryInputs(spark, awkward_tables)
    predict = predictions.stimulation_state_classifier
    prediction_dfs = predict_original_and_perturbed(
        inputs, predict, "file_name", "true", "'dbs on ' || file_name"
    )
    assert_only_other_folds_change(
        *(df["patient_id", "fold", "p_on"] for df in prediction_dfs)
    )


def test_held_out_scores_do_not_leak_into_predictions(spark, awkward_tables):
    def predict(measurements_df, catalog):
        return predictions.predict_best_score(
            analyze_measurements(measurements_df, catalog).units, catalog
        )

    candidate_filter = "condition != 'Med Off - DBS Off'"
    prediction_dfs = predict_original_and_perturbed(
        QueryInputs(spark, awkward_tables),
        predict,
        "value",
        candidate_filter,
        "value * 9",
    )
    assert_only_other_folds_change(*(df.drop("score") for df in prediction_dfs))


def test_observed_value_does_not_leak_into_its_imputed_estimate(spark, awkward_tables):
    def predict(measurements_df, catalog):
        matrices = analyze_measurements(measurements_df, catalog).matrices
        return predictions.impute_missing_means(matrices, catalog)

    cell_filter = "attribute = 'MeanSpeed' AND condition = 'Med Off - DBS Off'"
    prediction_dfs = predict_original_and_perturbed(
        QueryInputs(spark, awkward_tables), predict, "value", cell_filter, "value * 1.5"
    )
    assert_only_other_folds_change(
        *(df.where(cell_filter).drop("observed", "filled") for df in prediction_dfs)
    )

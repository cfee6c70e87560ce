"""Tests for cohort statistics, with every group split across multiple partitions."""

import numpy as np
import pandas as pd
import pytest

from kinerank.operators import cohort, resampling
from kinerank.operators.ordering import quantile, with_positions
from kinerank.queries import QUERIES
from kinerank.tasks import create_local_dataframe
from tests.helpers import assert_same_rows, run_sql_definition, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = np.random.default_rng(3)
SAMPLES = {
    "one": [5.0],
    "two": [1.0, 4.0],
    "constant": [0.1] * 40,
    "mostly zero": [0.0, 0.0, 0.0, 100.0],
    "glitch": [1.0, 2.0, 3.0, 4.0, -1e300],
    "two clumps": [0.0, 0.1, 0.2, 50.0, 50.1, 70.0],
    "ties": RNG.integers(0, 5, 201).astype(float).tolist(),
    "narrow": (1000 + RNG.normal(0, 1e-4, 150)).tolist(),
    "skewed": RNG.lognormal(0, 1.2, 700).tolist(),
}


def create_samples_df(spark, samples):
    rows = [
        ("m", "Left", name, f"p{index}", value)
        for name, sample in samples.items()
        for index, value in enumerate(sample)
    ]
    group_schema = "metric_name string, hand string, attribute_name string"
    return create_local_dataframe(
        spark, rows, f"{group_schema}, patient_id string, value double"
    )


def collect_by_attribute(df):
    return {row.attribute_name: row for row in df.collect()}


def test_box_and_bar_statistics_match_worked_example(spark):
    values = create_samples_df(
        spark,
        {"a": [1, 2, 3, 4, 100], "b": [2, 4, 6, None], "c": [5], "d": [0, 0, 0, 100]},
    )
    assert [
        row[2:] for row in collect_sorted_tuples(cohort.cohort_mean_sem(values))
    ] == [
        pytest.approx(("a", 5, 5, 22, 19.506409, 2)),
        pytest.approx(("b", 5, 3, 4, 1.154701, 4)),
        pytest.approx(("c", 5, 1, 5, None, 3)),
        pytest.approx(("d", 5, 4, 25, 25, 1)),
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            cohort.cohort_distribution(cohort.with_fences(values))
        )
    ] == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 3, 3, 4, 5, 2, 6, 0),
        ("c", 1, 5, 5, 5, 5, 5, 0),
        ("d", 4, 0, 0, 25, 0, 25, 1),
    ]


def test_unpivots_wide_matrix_to_patient_values(spark):
    matrix = create_local_dataframe(
        spark, [("p", 1, None)], "patient_id string, A double, B double"
    )
    assert collect_sorted_tuples(cohort.unpivot_metric(matrix, "m")) == [
        ("m", "Both", "A", "p", 1),
        ("m", "Both", "B", "p", None),
    ]


def test_quantiles_match_numpy(spark):
    probabilities = [0, 0.05, 0.25, 0.5, 0.9, 1]
    ordered = with_positions(
        create_samples_df(spark, SAMPLES), ["attribute_name"], "value", "patient_id"
    )
    quantiles = ordered.groupBy("attribute_name").agg(
        *(quantile("value", p) for p in probabilities)
    )
    for name, row in collect_by_attribute(quantiles).items():
        assert row[1:] == pytest.approx(
            np.quantile(SAMPLES[name], probabilities), rel=1e-12
        )


@pytest.mark.parametrize(
    "name", ["cohort_percentile_ranks", "outlier_measurements", "site_rollup"]
)
def test_order_statistics_are_independent_of_partitioning(spark, awkward_tables, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_tables), run_sql_definition(awkward_tables, name)
    )


def test_huber_means_match_bisection_reference(spark):
    actual = collect_by_attribute(
        cohort.robust_cohort_means(create_samples_df(spark, SAMPLES | {"none": [None]}))
    )
    assert actual.keys() == SAMPLES.keys()
    for name, sample in SAMPLES.items():
        median = np.median(sample)
        scaled_mad = 1.4826 * np.median(np.abs(sample - median))
        low = median - 10 * scaled_mad
        high = median + 10 * scaled_mad
        for _ in range(100):
            mid = (low + high) / 2
            root_is_above = (
                np.clip(sample - mid, -1.345 * scaled_mad, 1.345 * scaled_mad).sum() > 0
            )
            low, high = (mid, high) if root_is_above else (low, mid)
        assert actual[name][3:] == pytest.approx(
            (len(sample), median, scaled_mad, low), abs=1e-10
        )


def test_chunk_counts_combine_into_one_resample():
    chunks = [(0, 7), (7, 1), (8, 30), (38, 12)]
    counts = np.hstack(
        [resampling.draw_counts(-5, 50, *chunk, 4000) for chunk in chunks]
    )
    assert (counts.sum(axis=1) == 50).all()
    assert np.cov(counts.T) == pytest.approx(np.eye(50) - 1 / 50, abs=0.1)
    assert counts.mean(axis=0) == pytest.approx(1, abs=0.07)


@pytest.mark.parametrize("chunk_size", [64, resampling.CHUNK_SIZE])
def test_bootstrap_intervals_match_simulation_regardless_of_row_order(
    spark, chunk_size
):
    samples = {name: sample for name, sample in SAMPLES.items() if name != "glitch"}
    values = create_samples_df(spark, samples)
    intervals = resampling.bootstrap_cohort_means(values, chunk_size=chunk_size)
    actual = collect_by_attribute(intervals)
    for name, sample in samples.items():
        means = (
            np.random.default_rng(0).choice(sample, (10_000, len(sample))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        row = actual[name]
        assert (row.n_values, row.mean_value) == pytest.approx(
            (len(sample), np.mean(sample))
        )
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )
    recomputed = resampling.bootstrap_cohort_means(
        values.repartition(5, "value"), chunk_size=chunk_size
    )
    assert_same_rows(recomputed, intervals.toArrow())


@pytest.mark.parametrize("folder", ["cohort_tables", "awkward_tables"])
def test_approx_reference_ranges_have_rank_error_within_half_percent(
    spark, request, folder
):
    tables = request.getfixturevalue(folder)
    known_attributes = pd.read_parquet(
        f"{tables}/attribute_catalog.parquet"
    ).attribute_name
    df = run_sql_definition(tables, "measurements").to_pandas()
    df = df[np.isfinite(df.value) & df.attribute.isin(known_attributes)]
    groups = dict(list(df.groupby(["attribute", "med_state", "dbs_state"]).value))
    ranges = QUERIES["approx_reference_ranges"](spark, tables).collect()
    assert {row[:3]: row.n_values for row in ranges} == {
        key: len(v) for key, v in groups.items()
    }
    for row in ranges:
        for probability, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[4:], strict=True
        ):
            assert (groups[row[:3]] < estimate).sum() <= (
                probability + 0.005
            ) * row.n_values + 1
            assert (groups[row[:3]] <= estimate).sum() >= (
                probability - 0.005
            ) * row.n_values - 1


@pytest.mark.parametrize("folder", ["cohort_tables", "awkward_tables"])
def test_approx_counts_are_within_tolerance_for_every_period(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = run_sql_definition(tables, "typed_rows").to_pandas().dropna(subset="hand")
    month = df.arrived_at.dt.tz_convert("UTC").dt.strftime("%Y-%m")
    df["trial"] = df.patient_id + "/" + df.file_name
    exact = (
        pd.concat(df.assign(period=period) for period in (month, month.str[:4], "ALL"))
        .groupby(["condition", "period"])
        .agg({"hand": "size", "patient_id": "nunique", "trial": "nunique"})
    )
    counts = QUERIES["approx_cohort_counts"](spark, tables).collect()
    assert {row[:2]: row.n_rows for row in counts} == exact.hand.to_dict()
    for row in counts:
        assert row[3:] == pytest.approx(tuple(exact.loc[row[:2]])[1:], rel=0.05, abs=2)

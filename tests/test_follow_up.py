"""Check follow-up visits, programmed settings and effect tests against manual and NumPy results."""

import math
from datetime import UTC, timedelta

import numpy as np
import pandas as pd
import pytest

from kinerank.operators.follow_up import median_slope
from kinerank.queries import QUERIES
from tests import awkward
from tests.awkward import START
from tests.helpers import run_sql_definition, label

PR1, PR2, PR3 = (label(f"pr{n}") for n in (1, 2, 3))

# Synthetic left-hand rates for one patient, keyed by day offset: baseline, then programs 1 to 3.
VISITS = {
    0: (5, 8, 7, 6),
    10: (4, 5, 9, None),
    20: (50, 51, None, 52),
    40: (1, 3, None, 3),
}
DECISIONS = [
    (1, -1, PR1),
    (3, 0, PR1),
    (2, 0, PR3),
    (4, 5, PR1),
    (5, 20, PR2),
    (6, 30, None),
]


def to_day_offset(timestamp):
    return timestamp and (timestamp.astimezone(UTC) - START).days


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    def build_trial_rows(days):
        return [
            (
                10 * day + program,
                1,
                "p",
                file_name,
                "rate",
                str(rate),
                *[START + timedelta(day)] * 2,
            )
            for day in days
            for program, rate in enumerate(VISITS[day])
            for file_name in [f"dbson_pr{program}_left" if program else "left"]
            if rate is not None
        ]

    decisions = [
        (i, "p", "Left", setting, START + timedelta(day))
        for i, day, setting in DECISIONS
    ]
    rows_by_table = {
        "trials_raw": build_trial_rows([0]),
        "followup_trials": build_trial_rows([10, 20, 40]),
        "programmed_settings": decisions,
    }
    return awkward.write(tmp_path_factory.mktemp("visits"), rows_by_table)


@pytest.mark.parametrize("n_points, n_values", [(2, 9), (60, 2), (61, 1), (62, 10**6)])
def test_median_slope_is_exact_with_small_batch_size(n_points, n_values):
    rng = np.random.default_rng(n_points)
    x = rng.permutation(n_points) * 1.0
    y = rng.integers(n_values, size=n_points) * 1.0
    i, j = np.triu_indices(n_points, 1)
    assert median_slope(x, y, at_once=20) == np.median((y[i] - y[j]) / (x[i] - x[j]))


@pytest.mark.parametrize("folder", ["cohort_tables", "awkward_tables"])
def test_effect_tests_match_wilcoxon_with_fdr_correction(
    spark, request, many_partitions, folder
):
    tables = request.getfixturevalue(folder)
    group_keys = ["hand", "condition", "attribute"]
    changes = (
        run_sql_definition(tables, "changes").to_pandas().dropna(subset="catalog_pos")
    )
    changes = changes[
        np.isfinite(changes.improvement) & (changes.improvement.round(9) != 0)
    ]
    ranks = (
        changes.assign(gain=changes.improvement.round(9).abs())
        .groupby(group_keys)
        .gain.rank()
    )
    terms = changes.assign(n=1, up=changes.improvement > 0, square=ranks**2)
    expected = (
        terms.assign(total=ranks * terms.up)
        .groupby(group_keys)[["n", "up", "total", "square"]]
        .sum()
    )
    expected["z"] = (expected.total - expected.n * (expected.n + 1) / 4) / (
        np.sqrt(expected.pop("square")) / 2
    )
    expected["p"] = [math.erfc(abs(z) / math.sqrt(2)) for z in expected.z]
    p_values_desc = expected.p.sort_values(ascending=False)
    expected["q"] = (
        p_values_desc * len(expected) / np.arange(len(expected), 0, -1)
    ).cummin()
    actual = (
        QUERIES["setting_effect_tests"](spark, tables)
        .toPandas()
        .set_index(group_keys)
        .sort_index()
    )
    assert list(actual.index) == list(expected.index)
    assert actual.to_numpy(float) == pytest.approx(expected.to_numpy(float), abs=1e-9)

"""Hand-calculated test cases for wearing-off, retention and worklists on synthetic patients."""

import itertools
import math
from datetime import timedelta

import pytest

from kinerank import DEFAULT_BASELINE
from kinerank.operators.retention import kaplan_meier
from kinerank.tasks import create_local_dataframe
from tests import awkward
from tests.awkward import START
from tests.helpers import label, collect_sorted_tuples

PR1, PR2 = label("pr1"), label("pr2")
FILE_NAMES = ("left.csv", "dbson_pr1_left.csv", "dbson_pr2_left.csv")

_upload_counter = itertools.count()


def make_visit_rows(patient_id, day, *rates):
    """Build a visit's left-hand trial rows from the baseline, program 1 and program 2 rates."""
    return [
        (
            next(_upload_counter),
            1,
            patient_id,
            file_name,
            "rate",
            str(rate),
            *[START + timedelta(day)] * 2,
        )
        for file_name, rate in zip(FILE_NAMES, rates)
        if rate is not None
    ]


def make_programming_rows(*entries):
    return [
        (entry_id, patient_id, "Left", setting, START + timedelta(day))
        for entry_id, (patient_id, day, setting) in enumerate(entries)
    ]


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    rates_by_day = {
        10: (5, 11),
        20: (None, 99),
        25: (4, 8),
        40: (6, 7),
        50: (1, 1, 3),
        60: (2, 1, 4),
    }
    rates_by_day |= {80: (1, 2, 3), 90: (5, 6, 7)}
    setting_changes = [(1, PR1), (30, PR1), (45.5, PR2), (70, DEFAULT_BASELINE)]
    rows_by_table = {
        "trials_raw": make_visit_rows("p", 0, 5, 9, 7),
        "followup_trials": [
            row
            for day in rates_by_day
            for row in make_visit_rows("p", day, *rates_by_day[day])
        ],
        "programmed_settings": make_programming_rows(
            *(("p", *change) for change in setting_changes), ("q", 99, "")
        ),
    }
    return awkward.write(tmp_path_factory.mktemp("history"), rows_by_table)


def test_kaplan_meier_matches_published_survival_curve(spark, many_partitions):
    # Weeks in remission under 6-mercaptopurine (Freireich et al., 1963), the textbook example.
    relapsed = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censored = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    rows = [("drug", weeks, True) for weeks in relapsed] + [
        ("drug", weeks, False) for weeks in censored
    ]
    rows.append(("other", 6, True))
    durations_df = create_local_dataframe(
        spark, rows, "arm string, n_days int, changed boolean"
    )
    curve = collect_sorted_tuples(
        kaplan_meier(durations_df, "arm")
        .filter("arm = 'drug' AND n_changed > 0")
        .drop("arm")
    )
    _, at_risk, _, _, retention, std_error = zip(*curve)
    assert at_risk == (21, 17, 15, 12, 11, 7, 6)
    assert retention == pytest.approx(
        (0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448), abs=6e-4
    )
    assert std_error == pytest.approx(
        (0.076, 0.087, 0.096, 0.107, 0.114, 0.128, 0.135), abs=6e-4
    )
    assert std_error[0] == pytest.approx(math.sqrt(18 / 21 * 3 / 21 / 21))

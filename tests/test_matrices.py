"""Tests for pivoting values by attribute into wide tables, using manually computed results."""

import math

import pandas as pd
import pytest

from kinerank import analyze, clean_measurements
from kinerank.cli import main
from kinerank.operators.matrices import column_names, condition_matrix
from kinerank.plans.export import FORMATS, MatrixStore, export_matrices
from tests.helpers import (
    label,
    get_scan_ancestors,
    create_trials_df,
    collect_sorted_tuples,
)

EDGE_CASE_ATTRIBUTES = ['a,"b"\n', " rate ", "frequency", "Öffnung.`1`", "hand"]
TRIALS = {
    "001": {
        "left": {"rate": 2, "stdspeed": 5, "Tremor": 1, "Blank": "NA"},
        "dbson_pr1_left": {"rate": 3, "stdspeed": 5, "Tremor": 4},
        "dbson_pr2_left": {"rate": 6, "stdspeed": 3},
    }
}


@pytest.fixture(scope="module")
def analysis(spark):
    return analyze(create_trials_df(spark, TRIALS)).materialized()


def test_pivot_includes_known_and_unknown_attributes(analysis):
    matrix = condition_matrix(analysis.improvements, "improvement")
    assert matrix.attributes == ("StdSpeed", "Frequency", "Blank", "Tremor")
    assert matrix.value_columns == list(matrix.attributes)
    assert collect_sorted_tuples(matrix.table) == [
        ("001", "Left", label("pr1"), 0, 1, None, 3),
        ("001", "Left", label("pr2"), 2, 4, None, None),
    ]


def test_attribute_list_selects_columns_and_preserves_rows(analysis):
    matrix = condition_matrix(analysis.improvements, "raw_change", ["Tremor", "tremor"])
    assert collect_sorted_tuples(matrix.table.drop("patient_id", "hand")) == [
        (label("pr1"), 3, None),
        (label("pr2"), None, None),
    ]
    assert collect_sorted_tuples(matrix.cells(), "attribute", "col_pos", "value") == [
        ("Tremor", 1, 3)
    ]
    assert analysis.matrix("summary", []).table.count() == 3
    assert analysis.matrix("summary", []).cells().isEmpty()
    with pytest.raises(ValueError, match="only one column"):
        analysis.matrix("summary", ["Tremor", "Tremor"])


def test_hand_level_matrices_have_one_row_per_hand(analysis):
    effect, responsiveness = (
        analysis.matrix(name) for name in ("optimal_effect", "responsiveness")
    )
    assert collect_sorted_tuples(effect.table) == [("001", "Left", -2, 4, None, None)]
    assert responsiveness.attributes == ("StdSpeed", "Frequency")
    assert responsiveness.table.first()[2:] == pytest.approx(
        (2 / math.sqrt(2), 3 / math.sqrt(2))
    )


def test_rejects_attribute_count_above_pivot_limit(analysis, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="over 3 attributes"):
        analysis.matrix("summary")


def test_pivot_adds_no_shuffle(analysis):
    long_df = analysis.improvements
    wide_df = analysis.matrix("improvement").table
    [long_plan], [wide_plan] = get_scan_ancestors(long_df), get_scan_ancestors(wide_df)
    assert wide_plan.count("Exchange") == long_plan.count("Exchange")


def test_column_names_are_sanitized_and_unique_ignoring_case():
    assert column_names(
        ["Frequency", "frequency", "frequency__2", "再", "hand", "1", "n" * 30]
    ) == [
        "Frequency",
        "frequency__2",
        "frequency_2__3",
        "x__4",
        "hand__5",
        "x1__6",
        "n" * 24 + "__7",
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_edge_case_names_and_values(
    spark, tmp_path, file_format
):
    values = dict(
        zip(
            ["rate", *EDGE_CASE_ATTRIBUTES],
            [0.1 + 0.2, 0, -math.inf, 5e-324, math.inf, 7],
            strict=True,
        )
    )
    trials_df = create_trials_df(
        spark, {"": {"left": values}, "007": {"right": {"rate": 1}}}
    )
    export_matrices(
        analyze(trials_df), str(tmp_path / "[out]"), file_format=file_format
    )
    cells_df = MatrixStore(spark, str(tmp_path / "[out]"), file_format).cells()
    expected_cells = [("Frequency", values.pop("rate")), *sorted(values.items())]
    assert collect_sorted_tuples(
        cells_df, "patient_id", "col_pos", "attribute", "value"
    ) == [
        *(
            ("", position, *cell)
            for position, cell in enumerate(expected_cells, start=1)
        ),
        ("007", 1, "Frequency", 1),
    ]


def test_cli_exports_selected_values_and_attributes(spark, tmp_path):
    measurements_path = str(tmp_path / "measurements")
    output_dir = tmp_path / "out"
    clean_measurements(create_trials_df(spark, TRIALS)).write.parquet(measurements_path)
    cli_args = [
        "--value",
        "optimal_effect",
        "--attribute",
        "Frequency",
        "--attribute",
        "StdSpeed",
    ]
    assert main(["matrices", measurements_path, str(output_dir), *cli_args], spark) == 0
    assert [path.name for path in output_dir.iterdir()] == ["optimal_effect"]
    tables = (
        pd.read_csv(file, dtype=str) for file in output_dir.glob("*/values/*.csv")
    )
    assert pd.concat(tables).values.tolist() == [["001", "Left", "ALL", "4.0", "-2.0"]]

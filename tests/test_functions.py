"""Example-based tests for labels, number parsing, the attribute catalog and vector functions."""

import math

import pytest
from pyspark.sql import functions as F

from kinerank import STANDARD_CATALOG, Attribute, Catalog
from kinerank.catalog import MAX_CATALOG_ROWS
from kinerank.functions import labels
from kinerank.functions.numbers import parse_number
from kinerank.functions.times import utc_date
from kinerank.operators.comparisons import tucker_congruence
from kinerank.tasks import create_local_dataframe
from tests.helpers import column, collect_sorted_tuples


def evaluate_expressions(spark, inputs, *expressions) -> dict:
    rows = column(spark, inputs).select("x", *expressions).collect()
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def test_parses_condition_hand_and_sort_key_from_file_name(spark):
    expected = {
        "Med_Off_DBS_Off_Left_Run1.csv": ("Med Off - DBS Off", "Left", 0),
        "Med_Off_DBS_On_Pr7_Right.csv": ("Med Off - DBS On - Pr7", "Right", 7),
        "Med On DBS On Level_3 right.csv": ("Med On - DBS On - Level 3", "Right", 3),
        "medoff_dbson_pr02_LEFT.csv": ("Med Off - DBS On - pr02", "Left", 2),
        "Med_Off_DBS_On_Pr_3_Right.csv": ("Med Off - DBS On", "Right", 100),
        "Med-On_DBS-On_Left.csv": ("Med Off - DBS Off", "Left", 0),
        "Med_On_DBS_Off_Pr4_Right.csv": ("Med On - DBS Off - Pr4", "Right", 0),
        "Right_then_Left.csv": ("Med Off - DBS Off", "Left", 0),
        "DBS_On_Apr2024_Pr1_Right.csv": ("Med Off - DBS On - pr2024", "Right", 2024),
        "DBS_On_Level2.5_Wright.csv": ("Med Off - DBS On - Level2", "Right", 2),
        "Med_Off_DBS_On_Pr1.csv": ("Med Off - DBS On - Pr1", None, 1),
        "dbſ_on_med\u00a0on_pr٣_RİGHT.csv": ("Med Off - DBS Off", None, 0),
        f"dbson_pr{'9' * 30}.csv": (
            f"Med Off - DBS On - pr{'9' * 30}",
            None,
            2**63 - 1,
        ),
        f"dbson_pr{'0' * 30}5.csv": (f"Med Off - DBS On - pr{'0' * 30}5", None, 5),
    }
    condition = labels.condition("x")
    expressions = (condition, labels.hand("x"), labels.condition_sort_key(condition))
    assert evaluate_expressions(spark, expected, *expressions) == expected


def test_nonstandard_labels_sort_last(spark):
    expected = {"Med On": 200, "walking": 500, "Level 4": 4}
    assert (
        evaluate_expressions(spark, expected, labels.condition_sort_key("x"))
        == expected
    )


def test_normalizes_program_names(spark):
    expected = {
        "x - pr02": "x - Pr2",
        "x - LEVEL 30": "x - Level30",
        "x - pR000": "x - Pr0",
    }
    assert (
        evaluate_expressions(spark, expected, labels.normalize_condition("x"))
        == expected
    )


def test_parse_number_accepts_only_decimals_and_infinities(spark):
    expected = {
        " 1.5 ": 1.5,
        "1e3": 1e3,
        "5.": 5,
        "-.5": -0.5,
        "\v2\f\n": 2,
        "1e999": math.inf,
    }
    expected |= {"inf": math.inf, "\t-INFINITY\n": -math.inf, "+Inf": math.inf}
    invalid_inputs = [
        "",
        "NA",
        "NaN",
        "1,5",
        "1d",
        "3f",
        "0x1p3",
        "1_0",
        ".",
        "1e",
        "١",
        "1\0",
        "infin",
    ]
    expected |= dict.fromkeys([*invalid_inputs, None])
    assert evaluate_expressions(spark, expected, parse_number("x")) == expected


def test_alias_lookup_ignores_case_but_not_whitespace(spark):
    expected = {
        "cvSpeed": ("CVSpeed", "lower", "CV of Speed"),
        "RATE": ("Frequency", "higher", "Frequency"),
        "frequency": ("frequency", "higher", "frequency"),
        " ratedecay": (" ratedecay", "higher", " ratedecay"),
    }
    name = STANDARD_CATALOG.standard_name("x")
    expressions = (
        name,
        STANDARD_CATALOG.better_when(name),
        STANDARD_CATALOG.display_name(name),
    )
    assert evaluate_expressions(spark, expected, *expressions) == expected


def test_attribute_supports_multiple_aliases(spark):
    catalog = Catalog(
        Attribute(alias, 'It\'s "x"', "lower", "X") for alias in ("a", "ä\\")
    )
    assert catalog.names == ('It\'s "x"',)
    expected = dict.fromkeys(["A", "Ä\\"], catalog.names[0])
    assert evaluate_expressions(spark, expected, catalog.standard_name("x")) == expected


def test_standard_catalog_matches_catalog_table(spark, cohort_tables):
    catalog_df = spark.read.parquet(f"{cohort_tables}/attribute_catalog.parquet")
    assert Catalog.from_table(catalog_df).attributes == STANDARD_CATALOG.attributes


def test_rejects_oversized_catalog(spark):
    column_names = (
        "alias_name",
        "attribute_name",
        "better_when",
        "display_name",
        "catalog_pos",
    )
    catalog_df = spark.range(MAX_CATALOG_ROWS + 1).selectExpr(
        *(f"string(id) AS {name}" for name in column_names)
    )
    with pytest.raises(ValueError, match="more than"):
        Catalog.from_table(catalog_df)


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    expected = {
        "2024-12-31T23:59:59.9Z": "2024-12-31",
        "1969-12-31T23:59:59.9Z": "1969-12-31",
    }
    assert (
        evaluate_expressions(
            spark, expected, utc_date(F.to_timestamp("x")).cast("string")
        )
        == expected
    )


def test_tucker_congruence_handles_valid_and_invalid_pairs(spark):
    cases = [
        ([1, 2, 3], [3, 2, 1], "ok", 10 / 14),
        ([1, 2, 3], [-2, -4, -6], "ok", -1),
        ([1e200, 0], [1e-200, 1e-200], "ok", 0.5**0.5),
        ([0, 0], [1, 2], "ok", 0),
        ([], [], "ok", 0),
        ([1, None], [1, 2], "not_finite", None),
        ([1, 2], [math.nan, 2], "not_finite", None),
        ([math.inf], [1, 2], "length_mismatch", None),
        (None, [1], "missing", None),
    ]
    rows = [(pair_id, x, y) for pair_id, (x, y, _, _) in enumerate(cases)]
    pairs_df = create_local_dataframe(
        spark, rows, "pair_id int, x array<double>, y array<double>"
    )
    expected = [
        pytest.approx((pair_id, *case[2:])) for pair_id, case in enumerate(cases)
    ]
    assert collect_sorted_tuples(tucker_congruence(pairs_df)) == expected

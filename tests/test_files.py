"""Tests for reading trial files. All malformed and random CSV inputs are synthetic."""

import csv
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinerank.functions import csv_text
from kinerank.operators import files
from kinerank.plans.ingest import ingest_folders, write_files_to_tree
from kinerank.sources.folders import FolderTree, safe_folder_name
from kinerank.tasks import create_local_dataframe
from tests.helpers import column, collect_sorted_tuples

VALID_CSV = "Attribute,Value\nrate,2\n"


def validate_csv_texts(spark, csv_files):
    rows = [(file_id, *entry) for file_id, entry in enumerate(csv_files)]
    df = create_local_dataframe(
        spark, rows, "file_id int, file_name string, csv_text string"
    )
    return files.validate_trials(df)


def test_validation_assigns_first_matching_verdict(spark):
    cases = [
        ("UP.CSV", VALID_CSV, "ignored"),
        ("sub/deep.csv", VALID_CSV, "ignored"),
        (".hidden.csv", None, "ignored"),
        ("a.csv", None, "unreadable"),
        ("a.csv", "\ufeff\r\n\n", "unreadable"),
        ("a.csv", "attribute,value\n1,2,3\n", "missing_columns"),
        ("a.csv", "Attribute,Value \nrate,2\n", "missing_columns"),
        ("a.csv", '"Attribute,Value\nrate,2\n', "missing_columns"),
        ("a.csv", VALID_CSV + "rate,2,\n", "malformed"),
        ("a.csv", VALID_CSV + 'rate,"2""\n', "malformed"),
        ("a.csv", "Attribute,Value\n1,2\n,3\n", "bad_attributes"),
        ("a.csv", "Attribute,Value", "accepted"),
        ("_a.csv", VALID_CSV + 'say "hi,2\n', "accepted"),
    ]
    verdicts = collect_sorted_tuples(
        validate_csv_texts(spark, [case[:2] for case in cases]), "file_id", "verdict"
    )
    assert verdicts == list(enumerate(case[2] for case in cases))


def test_columns_are_resolved_from_each_file_header(spark):
    texts = [
        '\ufeff,Value,Attribute,Value\r\n0, 1 ,"a,\r\n""b""",9\r\n\r\n1,2\r\n',
        "Attribute,Value\nrate\nrate,\n",
    ]
    lines_df = files.read_trials(
        validate_csv_texts(spark, [("a.csv", text) for text in texts])
    )
    assert collect_sorted_tuples(
        lines_df, "file_id", "line_no", "attribute_raw", "value_raw"
    ) == [
        (0, 1, 'a,\r\n"b"', " 1 "),
        (0, 2, None, "2"),
        (1, 1, "rate", None),
        (1, 2, "rate", None),
    ]


def test_large_files_and_fields_are_not_truncated(spark):
    long_field = 'x,""y\n' * 100_000
    text = VALID_CSV + "rate,1\n" * 50_000 + f'note,"{long_field}"\n'
    lines_df = files.read_trials(validate_csv_texts(spark, [("a.csv", text)]))
    assert lines_df.selectExpr("count(*)", "max(length(value_raw))").first() == (
        50_002,
        500_000,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_csv_parsing_matches_standard_library(spark, rng):
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(400)}
    records = csv_text.split_records("x")
    has_unclosed_quote = F.exists(records, csv_text.has_unclosed_quote)
    parsed_df = column(spark, texts).select(
        "x", F.transform(records, csv_text.fields), has_unclosed_quote
    )
    for text, parsed_rows, is_unclosed in parsed_df.collect():
        assert parsed_rows == [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ], text
        last_row = list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1]
        assert is_unclosed == (last_row != ["end"]), text


def test_csv_round_trip_preserves_records(spark):
    schema = "name string, value double, flag boolean"
    rows = [
        (' "a",\r\nb\r', 0.1 + 0.2, True),
        (" 007 ", float("-inf"), None),
        ("é", 5e-324, False),
    ]
    df = create_local_dataframe(spark, rows, schema)
    fields_df = df.select(csv_text.fields(csv_text.to_record(df.schema)).alias("cells"))
    assert fields_df.select(*csv_text.from_fields("cells", df.schema)).collect() == rows


def test_ingest_preserves_folder_and_file_names(spark, tmp_path):
    root = tmp_path / "data [1] 100%"
    contents = {
        "001/a+b%20 Med On:left.csv": VALID_CSV.encode(),
        "_Prüf #1/_再_right.csv": VALID_CSV.encode(),
        "001/no_hand.csv": VALID_CSV.encode(),
        "001/sub/deep_left.csv": VALID_CSV.encode(),
        "001/folder_left.csv/x.csv": VALID_CSV.encode(),
        "001/latin1_left.csv": "Attribute,Value\nÖffnung,1\n".encode("latin-1"),
        "001/empty_left.csv": b"",
        "stray_left.csv": VALID_CSV.encode(),
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "nothing yet").mkdir()
    tree = FolderTree(spark, str(root))
    measurements_df, quarantine_df = ingest_folders(tree, str(tmp_path / "out"))
    assert collect_sorted_tuples(tree.patients()) == [
        ("001",),
        ("_Prüf #1",),
        ("nothing yet",),
    ]
    assert collect_sorted_tuples(measurements_df) == [
        (
            "001",
            "a+b%20 Med On:left.csv",
            1,
            "Left",
            "Med On - DBS Off",
            "Frequency",
            2,
        ),
        ("_Prüf #1", "_再_right.csv", 1, "Right", "Med Off - DBS Off", "Frequency", 2),
    ]
    assert collect_sorted_tuples(quarantine_df, "file_name", "verdict") == [
        ("empty_left.csv", "unreadable"),
        ("latin1_left.csv", "unreadable"),
    ]


def test_writes_latest_file_version_and_rejects_invalid_paths(spark, tmp_path):
    invalid_paths = [
        ("a/b", "x"),
        ("p", "../x"),
        ("p", "a//x"),
        ("p", "x/y"),
        ("p", "é" * 128),
    ]
    rows = [
        (file_id, *path, "lost", 9)
        for file_id, path in enumerate(invalid_paths, start=10)
    ]
    rows += [
        (3, "p", "x", "older", 1),
        (1, "p", "x", "tied", 2),
        (2, "p", "x", "won", 2),
    ]
    schema = "file_id int, patient_id string, file_name string, csv_text string, arrived_at int"
    rejected_df = write_files_to_tree(
        create_local_dataframe(spark, rows, schema), FolderTree(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(rejected_df) == [
        (*path, "impossible_path") for path in invalid_paths
    ]
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "won"
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    schema = "patient_id string, file_name string, content string"
    tree = FolderTree(spark, str(tmp_path / "tree"))
    with pytest.raises(Exception, match="not a path inside"):
        tree.write_files(
            create_local_dataframe(spark, [("..", "escaped.csv", "x")], schema)
        )
    assert not list(tmp_path.iterdir())


def test_safe_folder_name_hashes_only_unsafe_labels(spark):
    safe_labels = ["001", "a+b%20", ".a", "Prüf #1", "~a", "é" * 127]
    unsafe_labels = ["", ".", "..", "a/b", "é" * 128]
    folder_names = dict(
        column(spark, safe_labels + unsafe_labels)
        .select("x", safe_folder_name("x"))
        .collect()
    )
    assert [folder_names[label] for label in safe_labels] == safe_labels
    assert all(
        re.fullmatch("~[0-9a-f]{64}", folder_names[label]) for label in unsafe_labels
    )
